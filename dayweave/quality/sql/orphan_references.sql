WITH loaded AS (
    SELECT 'raw_sleep' AS table_name, subject_id, loaded_at FROM raw_sleep
    UNION ALL SELECT 'raw_activity', subject_id, loaded_at FROM raw_activity
    UNION ALL SELECT 'raw_weather', subject_id, loaded_at FROM raw_weather
    UNION ALL SELECT 'raw_commits', subject_id, loaded_at FROM raw_commits
)
SELECT table_name, subject_id::VARCHAR AS missing_key, count(*) AS row_count, min(loaded_at) AS first_seen,
       max(loaded_at) AS last_seen
FROM loaded ANTI JOIN subjects USING (subject_id)
GROUP BY ALL
UNION ALL
SELECT 'heart_events', device_id, count(*), min(ingested_at), max(ingested_at)
FROM heart_events ANTI JOIN subjects USING (device_id)
WHERE device_id IS NOT NULL
GROUP BY ALL
