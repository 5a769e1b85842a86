-- uses: typed_activity
WITH days AS (
    SELECT * FROM typed_activity
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, day
        ORDER BY loaded_at DESC, steps DESC NULLS LAST, activity_score DESC NULLS LAST,
                 active_calories DESC NULLS LAST, equivalent_walking_distance DESC NULLS LAST,
                 sedentary_time DESC NULLS LAST) = 1
)
SELECT subject_id, date_trunc('week', day)::DATE AS week_start, count(*) AS days_tracked,
       avg(activity_score) AS avg_activity_score, sum(steps)::BIGINT AS total_steps,
       sum(active_calories)::BIGINT AS total_active_calories,
       sum(equivalent_walking_distance) / 1000 AS total_distance_km,
       avg(sedentary_time) / 3600 AS avg_sedentary_hours
FROM days
GROUP BY ALL
