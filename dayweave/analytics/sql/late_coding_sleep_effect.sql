-- uses: night_hours, typed_commits
WITH labelled AS (
    SELECT *, EXISTS (
        SELECT 1 FROM typed_commits AS c
        WHERE c.subject_id = n.subject_id
          AND committed_at >= n.day - INTERVAL 2 HOUR AND committed_at < n.day + INTERVAL 4 HOUR) AS is_late
    FROM night_hours AS n
), grouped AS (
    SELECT subject_id, is_late, count(*) AS nights, avg(hours) AS mean, var_samp(hours) / count(*) AS error,
           count(DISTINCT hours) > 1 AS varies
    FROM labelled
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT subject_id, l.nights AS late_nights, o.nights AS other_nights, l.mean AS late_hours, o.mean AS other_hours,
       if(l.varies OR o.varies, (l.mean - o.mean) / sqrt(l.error + o.error), NULL) AS t_stat
FROM grouped AS l JOIN grouped AS o USING (subject_id)
WHERE l.is_late AND NOT o.is_late
