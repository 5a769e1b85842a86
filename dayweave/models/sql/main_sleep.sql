-- uses: typed_sleep
SELECT subject_id, day, efficiency AS sleep_score, total_sleep_duration / 3600 AS sleep_hours
FROM typed_sleep
QUALIFY row_number() OVER (
    PARTITION BY subject_id, day
    ORDER BY total_sleep_duration DESC NULLS LAST, id NULLS LAST, efficiency DESC NULLS LAST) = 1
