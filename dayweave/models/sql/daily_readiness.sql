-- uses: typed_sleep
SELECT subject_id, day, max(readiness_score) AS readiness
FROM typed_sleep
WHERE day IS NOT NULL AND readiness_score BETWEEN 0 AND 100
GROUP BY ALL
