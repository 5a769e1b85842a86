-- uses: typed_sleep
SELECT subject_id, total_sleep_duration / 3600 AS sleep_hours, efficiency, average_heart_rate FROM typed_sleep
