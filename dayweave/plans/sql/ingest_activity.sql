-- uses: newest_responses, fetched_records, typed_activity
SELECT subject_id, record ->> 'id' AS id, (record ->> 'day')::DATE AS day,
       $integer(record ->> 'score') AS score,
       $integer(record ->> 'active_calories') AS active_calories,
       $integer(record ->> 'total_calories') AS total_calories,
       $integer(record ->> 'steps') AS steps,
       $integer(record ->> 'equivalent_walking_distance') AS equivalent_walking_distance,
       $integer(record ->> 'sedentary_time') AS sedentary_time
FROM fetched_records SEMI JOIN newest_responses USING (response_id)
WHERE feed = 'activity'
UNION ALL
SELECT * EXCLUDE (loaded_at)
FROM typed_activity
WHERE subject_id NOT IN (SELECT subject_id FROM newest_responses WHERE feed = 'activity')
