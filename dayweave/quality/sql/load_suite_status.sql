-- uses: suite_checks
WITH checks AS (
    SELECT suite, loaded_at::DATE AS load_date, len(filled) AS strict_rules,
           unnest(filled || in_range) AS complies, generate_subscripts(filled || in_range, 1) AS rule
    FROM suite_checks
), rules AS (
    SELECT suite, load_date, count(*) AS row_count,
           100 * count(*) FILTER (complies) >= if(rule <= max(strict_rules), 100, 95) * count(complies) AS holds
    FROM checks
    GROUP BY suite, load_date, rule
)
SELECT load_date, suite, if(bool_and(holds), 'PASS', 'FAIL') AS status, max(row_count) AS row_count,
       (1 + count(*))::INTEGER AS evaluated, (1 + count(*) FILTER (holds))::INTEGER AS passed,
       (count(*) FILTER (NOT holds))::INTEGER AS failed
FROM rules
GROUP BY suite, load_date
