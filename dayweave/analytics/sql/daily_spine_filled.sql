-- uses: longest_hours
WITH calendar AS (
    SELECT subject_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM longest_hours
    GROUP BY subject_id
)
SELECT c.subject_id, c.day, if(c.day = o.day, hours, NULL) AS sleep_hours, hours AS filled_hours,
       (c.day - o.day)::INTEGER AS days_since_observed
FROM calendar AS c ASOF JOIN longest_hours AS o ON o.subject_id = c.subject_id AND c.day >= o.day
