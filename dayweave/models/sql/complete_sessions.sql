-- uses: typed_sleep
SELECT subject_id, id, day, total_sleep_duration / 3600 AS hours, efficiency, lowest_heart_rate,
       if(readiness_score BETWEEN 0 AND 100, readiness_score, NULL) AS readiness_score
FROM typed_sleep
WHERE total_sleep_duration BETWEEN 3600 AND 86400
  AND efficiency BETWEEN 0 AND 100
  AND lowest_heart_rate BETWEEN 30 AND 120
