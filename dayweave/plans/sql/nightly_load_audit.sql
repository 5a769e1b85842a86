-- uses: good_responses, feed_settings
WITH expected AS (
    SELECT *, unnest((SELECT list(DISTINCT fetched_at::DATE) FROM api_responses)) AS run_date FROM feed_settings
), fetched AS (
    SELECT subject_id, feed, fetched_at::DATE AS run_date,
           CASE feed
               WHEN 'weather' THEN 1
               WHEN 'commits' THEN list_sum(list_transform(json_extract(document, '$[*]'), lambda event:
                   if((event ->> 'type') = 'PushEvent', len(json_extract(event, '$.payload.commits[*]')), 0)))
               ELSE len(json_extract(document, '$.data[*]'))
           END AS records
    FROM good_responses
    QUALIFY row_number() OVER (
        PARTITION BY subject_id, feed, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT subject_id, feed, run_date,
       coalesce(skipped, if(fetched.feed IS NULL, 'skipped_api_error', 'loaded')) AS status,
       if(status = 'loaded', coalesce(records, 0), NULL)::BIGINT AS row_count,
       if(status = 'loaded' AND feed IN ('sleep', 'activity'), (run_date - 6) || ' to ' || run_date, NULL)
           AS date_range
FROM expected LEFT JOIN fetched USING (subject_id, feed, run_date)
