-- uses: fetched_records
SELECT subject_id, (record ->> 'day')::DATE AS day, record ->> 'id' AS id, $integer(record ->> 'steps') AS steps,
       $integer(record ->> 'score') AS activity_score, fetched_at
FROM fetched_records
WHERE feed = 'activity' AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subject_id, day ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
