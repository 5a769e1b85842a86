-- uses: main_sleep, typed_activity, typed_weather, typed_commits
WITH moved AS (
    SELECT subject_id, day, steps, activity_score FROM typed_activity
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, day
        ORDER BY loaded_at DESC, steps DESC NULLS LAST, activity_score DESC NULLS LAST) = 1
), observed AS (
    SELECT subject_id, dt::DATE AS day, temp_f, weather_main FROM typed_weather
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, day ORDER BY dt DESC, temp_kelvin DESC NULLS LAST, weather_main NULLS LAST) = 1
), coded AS (
    SELECT subject_id, committed_at::DATE AS day, count(DISTINCT sha) AS shas FROM typed_commits GROUP BY ALL
)
SELECT subject_id, day, sleep_score, sleep_hours, steps, activity_score, temp_f,
       weather_main AS weather_condition, coalesce(shas, 0) AS commit_count
FROM (SELECT subject_id, day FROM main_sleep UNION SELECT subject_id, day FROM moved)
LEFT JOIN main_sleep USING (subject_id, day)
LEFT JOIN moved USING (subject_id, day)
LEFT JOIN observed USING (subject_id, day)
LEFT JOIN coded USING (subject_id, day)
WHERE day IS NOT NULL
