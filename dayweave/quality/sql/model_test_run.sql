-- uses: weekly_summary_mart, range_violations, date_spine_gaps, future_commits
WITH keyed AS (
    SELECT 'stage_sleep' AS model, subject_id, id AS value FROM typed_sleep
    UNION ALL SELECT 'stage_activity', subject_id, id FROM typed_activity
    UNION ALL SELECT 'stage_weather', subject_id, dt::VARCHAR FROM typed_weather
    UNION ALL SELECT 'stage_commits', subject_id, sha FROM typed_commits
    UNION ALL SELECT 'daily_health_weather', subject_id, day::VARCHAR FROM daily_health_weather
    UNION ALL SELECT 'daily_wellness_mart', subject_id, day::VARCHAR FROM daily_wellness_mart
    UNION ALL SELECT 'weekly_summary_mart', subject_id, week_start::VARCHAR FROM weekly_summary_mart
), counted AS (
    SELECT model, column_name, value, count(subject_id) AS copies
    FROM (VALUES ('stage_sleep', 'id'), ('stage_activity', 'id'), ('stage_weather', 'dt'), ('stage_commits', 'sha'),
                 ('daily_health_weather', 'day'), ('daily_wellness_mart', 'day'),
                 ('weekly_summary_mart', 'week_start')) AS models (model, column_name)
    LEFT JOIN keyed USING (model)
    GROUP BY model, column_name, subject_id, value
), results AS (
    SELECT model, 'not_null' AS test, column_name, sum(if(value IS NULL, copies, 0))::BIGINT AS failures
    FROM counted GROUP BY ALL
    UNION ALL SELECT model, 'unique', column_name, count(value) FILTER (copies > 1) FROM counted GROUP BY ALL
    UNION ALL SELECT 'stage_sleep', 'not_null', 'day', count(*) - count(day) FROM typed_sleep
    UNION ALL SELECT 'stage_activity', 'not_null', 'day', count(*) - count(day) FROM typed_activity
    UNION ALL SELECT 'stage_commits', 'not_null', 'committed_at', count(*) - count(committed_at) FROM typed_commits
    UNION ALL SELECT 'stage_sleep', 'range', 'total_sleep_duration', count(*)
              FROM range_violations WHERE test = 'sleep_duration'
    UNION ALL SELECT 'stage_activity', 'range', 'activity_score', count(*)
              FROM range_violations WHERE test = 'activity_score'
    UNION ALL SELECT 'daily_wellness_mart', 'range', 'sleep_score', count(*)
              FROM range_violations WHERE test = 'sleep_score'
    UNION ALL SELECT 'daily_wellness_mart', 'continuity', 'day', count(*) FROM date_spine_gaps
    UNION ALL SELECT 'stage_commits', 'not_future', 'committed_at', count(*) FROM future_commits
)
SELECT *, failures = 0 AS passed FROM results
