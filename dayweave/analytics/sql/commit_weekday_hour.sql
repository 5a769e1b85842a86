-- uses: typed_commits
SELECT *, commits / sum(commits) OVER (PARTITION BY subject_id) AS share
FROM (
    SELECT subject_id, isodow(committed_at)::INTEGER AS weekday, hour(committed_at)::INTEGER AS hour,
           count(*) AS commits, count(DISTINCT committed_at::DATE) AS active_days
    FROM typed_commits
    WHERE committed_at IS NOT NULL
    GROUP BY ALL
)
