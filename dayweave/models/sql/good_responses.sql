SELECT response_id, subject_id, feed, fetched_at, try_cast(body AS JSON) AS document
FROM api_responses
WHERE http_status < 400 AND json_type(document) = if(feed = 'commits', 'ARRAY', 'OBJECT')
