-- uses: newest_responses, typed_weather
SELECT subject_id, $epoch(document ->> 'dt') AS dt,
       $number(document ->> '$.main.temp') AS temp,
       $number(document ->> '$.main.feels_like') AS feels_like,
       $number(document ->> '$.main.humidity') AS humidity,
       $number(document ->> '$.main.pressure') AS pressure,
       $number(document ->> '$.wind.speed') AS wind_speed,
       $number(document ->> '$.clouds.all') AS clouds_all,
       document ->> '$.weather[0].main' AS weather_main
FROM newest_responses
WHERE feed = 'weather'
UNION ALL
SELECT subject_id, epoch(dt)::BIGINT, temp_kelvin, feels_like_kelvin, humidity, pressure, wind_speed,
       clouds_all, weather_main
FROM typed_weather
WHERE subject_id NOT IN (SELECT subject_id FROM newest_responses WHERE feed = 'weather')
  AND subject_id NOT IN (SELECT subject_id FROM feed_settings WHERE skipped = 'skipped_no_api_key')
