-- uses: timed_events
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(back) AS window_start,
       count(*) AS event_count, avg(bpm) AS avg_bpm, min(bpm) AS min_bpm, max(bpm) AS max_bpm
FROM (SELECT *, unnest([0, 5]) AS back FROM timed_events)
GROUP BY ALL
