SELECT 'sleep' AS feed, 'id' AS column_name, subject_id, id AS record_key, loaded_at
FROM raw_sleep WHERE id IS NULL
UNION ALL SELECT 'sleep', 'day', subject_id, id, loaded_at FROM raw_sleep WHERE day IS NULL
UNION ALL SELECT 'activity', 'id', subject_id, id, loaded_at FROM raw_activity WHERE id IS NULL
UNION ALL SELECT 'activity', 'day', subject_id, id, loaded_at FROM raw_activity WHERE day IS NULL
UNION ALL SELECT 'weather', 'dt', subject_id, dt, loaded_at FROM raw_weather WHERE $epoch(dt) IS NULL
UNION ALL SELECT 'commits', 'sha', subject_id, sha, loaded_at FROM raw_commits WHERE sha IS NULL
UNION ALL
SELECT 'commits', 'committed_at', subject_id, sha, loaded_at FROM raw_commits WHERE $time(pushed_at) IS NULL
