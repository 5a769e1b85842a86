-- uses: commit_counts, daily_readiness
WITH starts AS (
    SELECT subject_id, day AS first_day
    FROM commit_counts AS c
    ANTI JOIN commit_counts AS eve ON eve.subject_id = c.subject_id AND eve.day = c.day - 1
), streaks AS (
    SELECT c.subject_id, first_day, max(day) AS last_day, count(*)::INTEGER AS days,
           sum(commits)::BIGINT AS commits, avg(readiness) AS avg_readiness
    FROM (SELECT * FROM commit_counts LEFT JOIN daily_readiness USING (subject_id, day)) AS c
    ASOF JOIN starts ON starts.subject_id = c.subject_id AND day >= first_day
    GROUP BY ALL
)
SELECT * EXCLUDE (avg_readiness),
       (lead(first_day) OVER (PARTITION BY subject_id ORDER BY first_day) - last_day - 1)::INTEGER AS rest_days,
       avg_readiness
FROM streaks
