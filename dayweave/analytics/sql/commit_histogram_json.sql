SELECT subject_id, $time(document ->> '$.commit.committer.date')::DATE::TIMESTAMP AS day, count(*) AS commits
FROM (SELECT subject_id, try_cast(detail_json AS JSON) AS document FROM raw_commits)
GROUP BY ALL
