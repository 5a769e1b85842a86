-- uses: suite_verdicts
SELECT subject_id, suite, coalesce(v.status, 'SKIP') AS status, coalesce(v.row_count, 0) AS row_count,
       coalesce(v.evaluated, 0) AS evaluated, coalesce(v.passed, 0) AS passed,
       coalesce(v.evaluated - v.passed, 0) AS failed
FROM (SELECT subject_id, unnest(['sleep', 'activity', 'weather']) AS suite FROM subjects)
LEFT JOIN suite_verdicts AS v USING (subject_id, suite)
