-- uses: main_sleep, typed_weather
SELECT s.*, temp_f, humidity, weather_main
FROM main_sleep AS s
LEFT JOIN typed_weather AS w ON w.subject_id = s.subject_id AND w.dt::DATE = s.day
