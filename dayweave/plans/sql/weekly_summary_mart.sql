-- uses: daily_wellness_mart
SELECT subject_id, date_trunc('week', day)::DATE AS week_start, avg(sleep_score) AS avg_sleep_score,
       avg(sleep_hours) AS avg_sleep_hours, sum(commit_count)::BIGINT AS total_commits,
       avg(temp_f) AS avg_temp_f, count(*) AS days_tracked
FROM daily_wellness_mart
GROUP BY ALL
