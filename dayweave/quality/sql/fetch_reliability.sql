-- uses: good_responses
WITH judged AS (
    SELECT *, fetched_at::DATE AS fetch_date, response_id IN (SELECT response_id FROM good_responses) AS is_good
    FROM api_responses
    WHERE feed IN ('sleep', 'activity', 'weather', 'commits')
)
SELECT feed, fetch_date, count(*) AS attempts, count(*) FILTER (is_good) AS good,
       count(*) FILTER (http_status IS NULL) AS timed_out, count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS refused,
       count(*) FILTER (http_status < 400 AND NOT is_good) AS garbled, count(DISTINCT subject_id) AS subjects,
       count(DISTINCT subject_id) FILTER (is_served AND NOT is_good) AS subjects_partly_served,
       count(DISTINCT subject_id) FILTER (NOT is_served) AS subjects_unserved
FROM (SELECT *, bool_or(is_good) OVER (PARTITION BY feed, fetch_date, subject_id) AS is_served FROM judged)
GROUP BY ALL
