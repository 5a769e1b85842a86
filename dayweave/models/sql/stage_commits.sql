-- uses: typed_commits
SELECT * EXCLUDE (loaded_at) FROM typed_commits
