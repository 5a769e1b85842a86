-- uses: typed_commits
SELECT subject_id, sha, repo, message, committed_at, count(*) OVER (PARTITION BY subject_id, sha) AS copies
FROM typed_commits
WHERE sha IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY subject_id, sha ORDER BY committed_at NULLS LAST, repo NULLS LAST, message NULLS LAST) = 1
