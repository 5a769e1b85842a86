SELECT device_id, count(*) AS event_count, max(id) AS last_id, round(10 * sum(bpm) / count(bpm)) / 10 AS avg_bpm,
       max(bpm) AS max_bpm, min(bpm) AS min_bpm, min(event_ts) AS earliest, max(event_ts) AS latest
FROM (SELECT * FROM heart_events QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY id DESC) <= 100)
GROUP BY device_id
