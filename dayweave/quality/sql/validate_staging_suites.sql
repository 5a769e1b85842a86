-- uses: suite_verdicts
SELECT suite, coalesce(v.status, 'SKIP') AS status, coalesce(v.row_count, 0) AS row_count,
       coalesce(v.evaluated, 0) AS evaluated, coalesce(v.passed, 0) AS passed,
       coalesce(v.evaluated - v.passed, 0) AS failed,
       if(bool_or(v.status = 'FAIL') OVER (), 'FAIL', 'PASS') AS overall
FROM (SELECT unnest(['sleep', 'activity', 'weather']) AS suite)
LEFT JOIN (SELECT * FROM suite_verdicts WHERE subject_id IS NULL) AS v USING (suite)
