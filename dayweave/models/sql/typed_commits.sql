SELECT subject_id, sha, repo, message, author_name, author_email, $time(pushed_at) AS committed_at, url,
       loaded_at
FROM raw_commits
