-- uses: typed_sleep, fetched_records
WITH versions AS (
    SELECT subject_id, id, day, total_sleep_duration, efficiency, loaded_at AS updated_at, true AS is_stored
    FROM typed_sleep
    UNION ALL
    SELECT subject_id, record ->> 'id', (record ->> 'day')::DATE, $number(record ->> 'total_sleep_duration'),
           $number(record ->> 'efficiency'), fetched_at, false
    FROM fetched_records
    WHERE feed = 'sleep'
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY subject_id, id
        ORDER BY updated_at DESC, total_sleep_duration DESC NULLS LAST, efficiency DESC NULLS LAST,
                 day DESC NULLS LAST) AS place
    FROM versions
    WHERE id IS NOT NULL
), seed AS (
    SELECT * FROM ranked WHERE is_stored QUALIFY place = min(place) OVER (PARTITION BY subject_id, id)
)
SELECT subject_id, id, r.day, r.total_sleep_duration, r.efficiency, r.updated_at,
       CASE WHEN seed.place IS NULL THEN 'inserted'
            WHEN r.day IS DISTINCT FROM seed.day
              OR r.total_sleep_duration IS DISTINCT FROM seed.total_sleep_duration
              OR r.efficiency IS DISTINCT FROM seed.efficiency THEN 'updated'
            ELSE 'unchanged' END AS action
FROM ranked AS r LEFT JOIN seed USING (subject_id, id)
WHERE r.place = 1
