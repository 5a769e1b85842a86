SELECT *, count(*) AS n_records
FROM (
    SELECT 'sleep' AS feed, subject_id, id AS record_key FROM raw_sleep
    UNION ALL SELECT 'activity', subject_id, id FROM raw_activity
    UNION ALL SELECT 'weather', subject_id, $epoch(dt)::VARCHAR FROM raw_weather
    UNION ALL SELECT 'commits', subject_id, sha FROM raw_commits
)
WHERE record_key IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
