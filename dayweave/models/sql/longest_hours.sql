-- uses: typed_sleep
SELECT subject_id, day, max(total_sleep_duration) / 3600 AS hours
FROM typed_sleep
WHERE day IS NOT NULL AND total_sleep_duration IS NOT NULL
GROUP BY ALL
