-- uses: main_sleep, commit_counts
WITH scored AS (
    SELECT *, unnest([-1, 0, 1]) AS lag_days FROM main_sleep WHERE day IS NOT NULL AND sleep_score BETWEEN 0 AND 100
), pairs AS (
    SELECT s.subject_id, lag_days, sleep_score AS x, coalesce(commits, 0) AS y
    FROM scored AS s LEFT JOIN commit_counts AS c ON c.subject_id = s.subject_id AND c.day = s.day + lag_days
)
SELECT subject_id, lag_days, count(*) AS days,
       if(count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY subject_id, lag_days
