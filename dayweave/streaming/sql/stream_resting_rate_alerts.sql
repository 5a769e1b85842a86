-- uses: resting_rates
SELECT id, subject_id, event_ts, bpm, avg(resting_rate) AS baseline_rate
FROM heart_events JOIN subjects USING (device_id) JOIN resting_rates USING (subject_id)
WHERE bpm BETWEEN 30 AND 220 AND event_ts::DATE - day BETWEEN 1 AND 7
GROUP BY id, subject_id, event_ts, bpm
HAVING bpm > 2 * avg(resting_rate)
