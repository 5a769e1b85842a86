SELECT subject_id,
       make_timestamp($epoch(raw.dt) * 1000000) AS dt,
       $number(raw.main.temp) AS temp_kelvin,
       $number(raw.main.feels_like) AS feels_like_kelvin,
       $number(raw.main.humidity) AS humidity,
       $number(raw.main.pressure) AS pressure,
       $number(wind.speed) AS wind_speed,
       weather[1].main AS weather_main,
       weather[1].description AS weather_description,
       $number(clouds."all") AS clouds_all,
       (temp_kelvin - 273.15) * 9 / 5 + 32 AS temp_f,
       loaded_at
FROM raw_weather AS raw
