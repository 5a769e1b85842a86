-- uses: typed_sleep, typed_activity, typed_weather
-- For every staged row: whether it meets each not-null rule, and each range rule (null if it has no value).
SELECT 'sleep' AS suite, subject_id, loaded_at, [id IS NOT NULL, day IS NOT NULL] AS filled,
       [efficiency BETWEEN 0 AND 100, lowest_heart_rate BETWEEN 30 AND 120,
        average_heart_rate BETWEEN 40 AND 140, total_sleep_duration BETWEEN 0 AND 86400] AS in_range
FROM typed_sleep
UNION ALL
SELECT 'activity', subject_id, loaded_at, [id IS NOT NULL, day IS NOT NULL],
       [activity_score BETWEEN 0 AND 100, steps BETWEEN 0 AND 100000, active_calories BETWEEN 0 AND 10000]
FROM typed_activity
UNION ALL
SELECT 'weather', subject_id, loaded_at, [dt IS NOT NULL],
       [temp_kelvin BETWEEN 200 AND 340, humidity BETWEEN 0 AND 100, pressure BETWEEN 870 AND 1084,
        wind_speed BETWEEN 0 AND 200]
FROM typed_weather
