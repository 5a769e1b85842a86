-- uses: typed_sleep, typed_activity, typed_weather, typed_commits
WITH dated AS (
    SELECT 'sleep' AS feed, subject_id, day, loaded_at FROM typed_sleep
    UNION ALL SELECT 'activity', subject_id, day, loaded_at FROM typed_activity
    UNION ALL SELECT 'weather', subject_id, dt::DATE, loaded_at FROM typed_weather
    UNION ALL SELECT 'commits', subject_id, committed_at::DATE, loaded_at FROM typed_commits
)
SELECT subject_id, feed, max(day) AS latest_day, (DATE '2024-03-06' - latest_day)::INTEGER AS age_days,
       count(*) FILTER (loaded_at::DATE - day > 1) AS late_rows,
       CASE WHEN latest_day IS NULL THEN 'missing' WHEN age_days > 1 THEN 'stale' ELSE 'fresh' END AS status
FROM (SELECT subject_id, unnest(['sleep', 'activity', 'weather', 'commits']) AS feed FROM subjects)
LEFT JOIN (SELECT * FROM dated WHERE day <= '2024-03-06') USING (subject_id, feed)
GROUP BY subject_id, feed
