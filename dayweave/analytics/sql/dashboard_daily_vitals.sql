-- uses: typed_sleep
SELECT subject_id, day, metric, value
FROM typed_sleep UNPIVOT INCLUDE NULLS (value FOR metric IN (efficiency, readiness_score, average_heart_rate))
