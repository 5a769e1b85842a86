-- uses: typed_weather
WITH observed AS (
    SELECT subject_id, dt, lower(weather_main) AS weather_condition, temp_kelvin
    FROM typed_weather
    WHERE dt IS NOT NULL AND temp_kelvin BETWEEN 200 AND 340
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, dt ORDER BY temp_kelvin DESC, weather_condition NULLS LAST) = 1
), worn AS (
    SELECT subject_id, event_ts, bpm
    FROM heart_events JOIN subjects USING (device_id)
    WHERE event_ts IS NOT NULL AND bpm BETWEEN 30 AND 220
)
SELECT worn.subject_id, weather_condition, count(*) AS readings, avg(bpm) AS avg_bpm,
       avg(temp_kelvin) AS avg_temp_kelvin
FROM worn ASOF JOIN observed ON observed.subject_id = worn.subject_id AND event_ts >= dt
WHERE event_ts <= dt + INTERVAL 24 HOUR
GROUP BY ALL
