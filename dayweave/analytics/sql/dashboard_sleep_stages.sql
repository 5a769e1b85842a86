-- uses: typed_sleep
SELECT subject_id, day, replace(part, 'duration', 'hours') AS stage, duration / 3600 AS hours,
       total_sleep_duration / 3600 AS total_sleep_hours, average_heart_rate
FROM typed_sleep
UNPIVOT INCLUDE NULLS (duration FOR part IN (deep_sleep_duration, rem_sleep_duration, light_sleep_duration))
