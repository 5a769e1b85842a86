-- uses: typed_sleep
SELECT subject_id, day, efficiency, readiness_score, average_heart_rate
FROM typed_sleep
WHERE day IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_id
    ORDER BY day DESC, id DESC NULLS LAST, loaded_at DESC, efficiency DESC NULLS LAST,
             readiness_score DESC NULLS LAST, average_heart_rate DESC NULLS LAST) = 1
