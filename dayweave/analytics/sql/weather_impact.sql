-- uses: daily_steps, daily_readiness, typed_weather
WITH observed AS (
    SELECT subject_id, dt::DATE AS day, lower(weather_main) AS weather_condition, temp_kelvin
    FROM typed_weather
    WHERE temp_kelvin BETWEEN 200 AND 340
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, day ORDER BY dt DESC, temp_kelvin DESC, weather_condition NULLS LAST) = 1
)
SELECT weather_condition, (floor(temp_kelvin / 5) * 5)::INTEGER AS band_kelvin, count(*) AS days,
       count(DISTINCT subject_id) AS subjects, avg(steps) AS avg_steps, avg(steps - usual_steps) AS step_lift,
       avg(readiness) AS avg_readiness
FROM (SELECT *, avg(steps) OVER (PARTITION BY subject_id) AS usual_steps FROM daily_steps)
JOIN observed USING (subject_id, day)
LEFT JOIN daily_readiness USING (subject_id, day)
GROUP BY ALL
