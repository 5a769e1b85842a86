-- uses: resting_rates
SELECT r.subject_id, r.day, r.resting_rate, count(b.day) AS baseline_days, avg(b.resting_rate) AS baseline_rate,
       if(baseline_days >= 7 AND count(DISTINCT b.resting_rate) > 1,
          (r.resting_rate - baseline_rate) / stddev_samp(b.resting_rate), NULL) AS z_score
FROM resting_rates AS r
LEFT JOIN resting_rates AS b ON b.subject_id = r.subject_id AND b.day BETWEEN r.day - 28 AND r.day - 1
GROUP BY r.subject_id, r.day, r.resting_rate
