-- uses: suite_checks
-- One row per suite and subject with rows, and one per suite over all subjects with a null subject.
WITH checks AS (
    SELECT suite, subject_id, len(filled) AS strict_rules, unnest(filled || in_range) AS complies,
           generate_subscripts(filled || in_range, 1) AS rule
    FROM suite_checks
), rules AS (
    SELECT suite, subject_id, count(*) AS row_count,
           100 * count(*) FILTER (complies) >= if(rule <= max(strict_rules), 100, 95) * count(complies) AS holds
    FROM checks
    GROUP BY suite, rule, ROLLUP (subject_id)
)
SELECT suite, subject_id, if(bool_and(holds), 'PASS', 'FAIL') AS status, max(row_count) AS row_count,
       (1 + count(*))::INTEGER AS evaluated, (1 + count(*) FILTER (holds))::INTEGER AS passed
FROM rules
GROUP BY suite, subject_id
