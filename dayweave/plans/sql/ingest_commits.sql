-- uses: newest_responses
WITH fetched AS (
    SELECT subject_id, unnest(document -> '$[*]') AS event FROM newest_responses WHERE feed = 'commits'
), pushed AS (
    SELECT *, unnest(event -> '$.payload.commits[*]') AS item FROM fetched WHERE (event ->> 'type') = 'PushEvent'
)
SELECT subject_id, event ->> '$.repo.name' AS repo, item ->> 'sha' AS sha, item ->> 'message' AS message,
       item ->> '$.author.name' AS author_name, item ->> '$.author.email' AS author_email,
       item ->> 'url' AS url, event ->> 'created_at' AS pushed_at
FROM pushed
UNION ALL
SELECT * EXCLUDE (detail_json, loaded_at)
FROM raw_commits
WHERE subject_id NOT IN (SELECT subject_id FROM newest_responses WHERE feed = 'commits')
