-- uses: typed_commits
SELECT subject_id, committed_at::DATE::TIMESTAMP AS day, count(*) AS commits FROM typed_commits GROUP BY ALL
