SELECT subject_id, day::DATE AS day, max($number(steps)) AS steps
FROM raw_activity
WHERE day IS NOT NULL AND $number(steps) BETWEEN 0 AND 100000
GROUP BY ALL
