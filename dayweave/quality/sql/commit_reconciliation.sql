-- uses: daily_wellness_mart
WITH losses AS (
    SELECT c.subject_id, count(*) AS raw_commits, count(*) FILTER (committed_at IS NULL) AS undated,
           count(committed_at) - count(slept.day) AS without_sleep
    FROM typed_commits AS c
    LEFT JOIN main_sleep AS slept ON slept.subject_id = c.subject_id AND slept.day = committed_at::DATE
    GROUP BY ALL
)
SELECT losses.*, coalesce(total, 0) - (raw_commits - undated - without_sleep) AS recounted,
       coalesce(total, 0) AS mart_commits
FROM losses
LEFT JOIN (SELECT subject_id, sum(commit_count)::BIGINT AS total FROM daily_wellness_mart GROUP BY ALL)
    USING (subject_id)
