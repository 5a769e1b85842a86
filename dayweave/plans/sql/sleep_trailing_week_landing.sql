SELECT * EXCLUDE (readiness, loaded_at), readiness.score AS readiness_score
FROM raw_sleep
WHERE day::DATE BETWEEN DATE '2024-03-05' - 6 AND DATE '2024-03-05'
