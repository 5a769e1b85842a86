WITH pushes AS (
    SELECT DISTINCT event_id, subject_id, device_id, $time(created_at) AS pushed_at
    FROM account_events JOIN subjects USING (subject_id)
    WHERE event_type = 'PushEvent' AND device_id IS NOT NULL AND pushed_at IS NOT NULL
)
SELECT event_id, subject_id, pushed_at, count(bpm) AS readings, avg(bpm) AS avg_bpm, max(bpm) AS max_bpm
FROM pushes
LEFT JOIN (SELECT * FROM heart_events WHERE bpm BETWEEN 30 AND 220) AS e
    ON e.device_id = pushes.device_id
   AND event_ts BETWEEN pushed_at - INTERVAL 15 MINUTE AND pushed_at + INTERVAL 15 MINUTE
GROUP BY ALL
