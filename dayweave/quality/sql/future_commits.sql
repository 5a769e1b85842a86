-- uses: typed_commits
SELECT subject_id, sha, repo, committed_at FROM typed_commits WHERE committed_at > TIMESTAMP '2024-03-09'
