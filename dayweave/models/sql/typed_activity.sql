SELECT subject_id, id, day::DATE AS day,
       $integer(score) AS activity_score,
       $integer(active_calories) AS active_calories,
       $integer(total_calories) AS total_calories,
       $integer(steps) AS steps,
       $integer(equivalent_walking_distance) AS equivalent_walking_distance,
       $integer(sedentary_time) AS sedentary_time,
       loaded_at
FROM raw_activity
