-- uses: typed_commits
SELECT subject_id, committed_at::DATE AS day, count(*) AS commits
FROM typed_commits
WHERE committed_at IS NOT NULL
GROUP BY ALL
