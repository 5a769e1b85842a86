-- uses: typed_sleep
SELECT subject_id, week_start, metric, value
FROM (
    SELECT subject_id, date_trunc('week', day)::DATE AS week_start,
           avg(total_sleep_duration / 3600) AS avg_sleep_hours, avg(efficiency) AS avg_efficiency
    FROM typed_sleep
    GROUP BY ALL
) UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_sleep_hours, avg_efficiency))
