-- uses: resting_rates
SELECT *, list_reduce(
    list(resting_rate) OVER (PARTITION BY subject_id ORDER BY day),
    lambda smoothed, rate: smoothed + 0.2 * least(greatest(rate - smoothed, -5), 5)) AS smoothed_rate
FROM resting_rates
