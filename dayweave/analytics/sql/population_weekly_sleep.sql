-- uses: night_hours
SELECT week_start, count(DISTINCT subject_id) AS subjects, count(*) AS nights, avg(hours) AS avg_hours,
       quantile_cont(hours, 0.1) AS p10_hours, quantile_cont(hours, 0.5) AS median_hours,
       quantile_cont(hours, 0.9) AS p90_hours
FROM (SELECT *, date_trunc('week', day)::DATE AS week_start FROM night_hours)
GROUP BY ROLLUP (week_start)
HAVING count(*) > 0
