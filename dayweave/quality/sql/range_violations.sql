-- uses: typed_activity, daily_health_weather
SELECT 'sleep_duration' AS test, subject_id, id, day, total_sleep_duration AS value
FROM typed_sleep WHERE total_sleep_duration NOT BETWEEN 3600 AND 86400
UNION ALL
SELECT 'activity_score', subject_id, id, day, activity_score
FROM typed_activity WHERE activity_score NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'sleep_score', subject_id, NULL, day, sleep_score
FROM daily_health_weather WHERE sleep_score NOT BETWEEN 0 AND 100
