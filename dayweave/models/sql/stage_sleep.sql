-- uses: typed_sleep
SELECT subject_id, id, day, total_sleep_duration, rem_sleep_duration, deep_sleep_duration, efficiency,
       lowest_heart_rate AS hr_lowest, average_heart_rate AS hr_average
FROM typed_sleep
