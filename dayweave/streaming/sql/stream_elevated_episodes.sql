-- uses: timed_events
WITH instants AS (
    SELECT device_id, event_ts, max(bpm) AS bpm FROM timed_events WHERE bpm BETWEEN 30 AND 220 GROUP BY ALL
), marked AS (
    SELECT *, lag(bpm) OVER worn <= 120 OR event_ts > lag(event_ts) OVER worn + INTERVAL 2 MINUTE AS opens
    FROM instants
    WINDOW worn AS (PARTITION BY device_id ORDER BY event_ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS number
    FROM marked
    WHERE bpm > 120
)
SELECT device_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS readings,
       max(bpm) AS peak_bpm
FROM numbered
GROUP BY device_id, number
HAVING count(*) >= 5
