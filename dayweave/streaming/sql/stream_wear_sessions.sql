-- uses: timed_events
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) + INTERVAL 5 MINUTE AS opens
    FROM timed_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS number FROM marked
)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS event_count,
       avg(bpm) AS avg_bpm
FROM numbered
GROUP BY device_id, number
