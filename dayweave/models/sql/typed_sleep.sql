SELECT subject_id, id, day::DATE AS day,
       $number(total_sleep_duration) AS total_sleep_duration,
       $number(rem_sleep_duration) AS rem_sleep_duration,
       $number(deep_sleep_duration) AS deep_sleep_duration,
       $number(light_sleep_duration) AS light_sleep_duration,
       $number(efficiency) AS efficiency,
       $number(lowest_heart_rate) AS lowest_heart_rate,
       $number(average_heart_rate) AS average_heart_rate,
       $number(readiness.score) AS readiness_score,
       loaded_at
FROM raw_sleep
