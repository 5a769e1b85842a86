-- uses: ingest_sleep, ingest_weather, ingest_commits
WITH longest AS (
    SELECT * FROM ingest_sleep
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, day
        ORDER BY total_sleep_duration DESC NULLS LAST, id NULLS LAST, efficiency DESC NULLS LAST) = 1
), coded AS (
    SELECT subject_id, $time(pushed_at)::DATE AS day, count(*) AS commits FROM ingest_commits GROUP BY ALL
), observed AS (
    SELECT subject_id, make_timestamp(dt * 1000000)::DATE AS day, temp FROM ingest_weather
)
SELECT subject_id, date_trunc('week', day)::DATE AS week_start, avg(efficiency) AS avg_sleep_score,
       avg(total_sleep_duration / 3600) AS avg_sleep_hours, sum(coalesce(commits, 0))::BIGINT AS total_commits,
       avg((temp - 273.15) * 9 / 5 + 32) AS avg_temp_f, count(*) AS days_tracked
FROM longest LEFT JOIN observed USING (subject_id, day) LEFT JOIN coded USING (subject_id, day)
GROUP BY ALL
