-- uses: flatten_push_commits
SELECT subject_id, sha, event_id, repo, $time(pushed_at) AS committed_at
FROM flatten_push_commits ANTI JOIN raw_commits USING (subject_id, sha)
WHERE sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, sha ORDER BY committed_at NULLS LAST, event_id) = 1
