-- uses: daily_health_weather, commit_counts
SELECT subject_id, day, sleep_score, sleep_hours, temp_f, humidity, weather_main AS weather_condition,
       coalesce(commits, 0) AS commit_count
FROM daily_health_weather LEFT JOIN commit_counts USING (subject_id, day)
