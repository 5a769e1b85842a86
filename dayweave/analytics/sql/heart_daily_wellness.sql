-- uses: longest_hours
WITH days AS (
    SELECT subject_id, event_ts::DATE AS day, count(*) AS readings, avg(bpm) AS avg_bpm, min(bpm) AS min_bpm,
           max(bpm) AS max_bpm
    FROM heart_events JOIN subjects USING (device_id)
    WHERE event_ts IS NOT NULL AND bpm BETWEEN 30 AND 220
    GROUP BY ALL
)
SELECT days.*, slept.hours AS sleep_hours, later.hours AS next_sleep_hours
FROM days
LEFT JOIN longest_hours AS slept ON slept.subject_id = days.subject_id AND slept.day = days.day
LEFT JOIN longest_hours AS later ON later.subject_id = days.subject_id AND later.day = days.day + 1
