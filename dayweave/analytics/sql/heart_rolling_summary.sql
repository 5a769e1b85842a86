SELECT id, device_id, count(*) OVER recent AS event_count, avg(bpm) OVER recent AS avg_bpm,
       min(bpm) OVER recent AS min_bpm, max(bpm) OVER recent AS max_bpm
FROM heart_events
WHERE device_id IS NOT NULL
WINDOW recent AS (PARTITION BY device_id ORDER BY id ROWS 99 PRECEDING)
