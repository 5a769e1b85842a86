-- uses: newest_responses, fetched_records, typed_sleep
SELECT subject_id, record ->> 'id' AS id, (record ->> 'day')::DATE AS day,
       $number(record ->> 'total_sleep_duration') AS total_sleep_duration,
       $number(record ->> 'rem_sleep_duration') AS rem_sleep_duration,
       $number(record ->> 'deep_sleep_duration') AS deep_sleep_duration,
       $number(record ->> 'light_sleep_duration') AS light_sleep_duration,
       $number(record ->> 'efficiency') AS efficiency,
       $number(record ->> 'lowest_heart_rate') AS lowest_heart_rate,
       $number(record ->> 'average_heart_rate') AS average_heart_rate,
       $number(record ->> '$.readiness.score') AS readiness_score
FROM fetched_records SEMI JOIN newest_responses USING (response_id)
WHERE feed = 'sleep'
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM typed_sleep
WHERE subject_id NOT IN (SELECT subject_id FROM newest_responses WHERE feed = 'sleep')
