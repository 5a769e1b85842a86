-- uses: night_hours, daily_readiness, daily_steps, commit_counts, typed_weather
WITH warmest AS (
    SELECT subject_id, dt::DATE AS day, max(temp_kelvin) AS kelvin
    FROM typed_weather WHERE temp_kelvin BETWEEN 200 AND 340 GROUP BY ALL
), measured AS (
    SELECT subject_id, day, unnest(['commits', 'readiness', 'sleep', 'steps', 'temp']) AS metric,
           unnest([coalesce(commits, 0), readiness, hours, steps, kelvin]) AS value
    FROM (SELECT DISTINCT subject_id, day FROM typed_sleep WHERE day IS NOT NULL)
    LEFT JOIN night_hours USING (subject_id, day)
    LEFT JOIN daily_readiness USING (subject_id, day)
    LEFT JOIN daily_steps USING (subject_id, day)
    LEFT JOIN warmest USING (subject_id, day)
    LEFT JOIN commit_counts USING (subject_id, day)
), pairs AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM measured AS a JOIN measured AS b USING (subject_id, day)
    WHERE a.metric < b.metric AND a.value IS NOT NULL AND b.value IS NOT NULL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY metric_a, metric_b ORDER BY x)
               + (count(*) OVER (PARTITION BY metric_a, metric_b, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY metric_a, metric_b ORDER BY y)
               + (count(*) OVER (PARTITION BY metric_a, metric_b, y) - 1) / 2 AS y_rank
    FROM pairs
), coefficients AS (
    SELECT metric_a, metric_b, count(*) AS days, corr(x, y) AS pearson, corr(x_rank, y_rank) AS spearman,
           count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS is_defined
    FROM ranked
    GROUP BY ALL
)
SELECT metric_a, metric_b, coalesce(days, 0) AS days, if(is_defined, pearson, NULL) AS pearson,
       if(is_defined, spearman, NULL) AS spearman
FROM (VALUES ('commits', 'readiness'), ('commits', 'sleep'), ('commits', 'steps'), ('commits', 'temp'),
             ('readiness', 'sleep'), ('readiness', 'steps'), ('readiness', 'temp'), ('sleep', 'steps'),
             ('sleep', 'temp'), ('steps', 'temp')) AS wanted (metric_a, metric_b)
LEFT JOIN coefficients USING (metric_a, metric_b)
