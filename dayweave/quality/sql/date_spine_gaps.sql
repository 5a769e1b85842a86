-- uses: daily_health_weather
SELECT subject_id, day, lag(day) OVER (PARTITION BY subject_id ORDER BY day) AS prev_day
FROM daily_health_weather
WHERE day IS NOT NULL
QUALIFY day - prev_day <> 1
