-- uses: night_hours, daily_steps, commit_counts
SELECT subject_id, isodow(day)::INTEGER AS weekday, count(*) AS nights, avg(hours) AS avg_sleep_hours,
       avg(hours / usual_hours) AS sleep_ratio, avg(steps) AS avg_steps, avg(coalesce(commits, 0)) AS avg_commits
FROM (SELECT *, avg(hours) OVER (PARTITION BY subject_id) AS usual_hours FROM night_hours)
LEFT JOIN daily_steps USING (subject_id, day)
LEFT JOIN commit_counts USING (subject_id, day)
GROUP BY ALL
