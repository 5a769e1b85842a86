-- uses: typed_sleep
SELECT subject_id, day, min(lowest_heart_rate) AS resting_rate
FROM typed_sleep
WHERE day IS NOT NULL AND lowest_heart_rate BETWEEN 30 AND 120
GROUP BY ALL
