-- uses: fetched_records
WITH objects AS (
    SELECT feed, fetched_at::DATE AS fetch_date, record,
           count(*) OVER (PARTITION BY feed, fetched_at::DATE) AS total,
           min(fetched_at::DATE) OVER (PARTITION BY feed) AS feed_since
    FROM (
        SELECT feed, fetched_at, record FROM fetched_records WHERE feed IN ('sleep', 'activity')
        UNION ALL SELECT feed, fetched_at, document FROM good_responses WHERE feed = 'weather'
    )
    WHERE json_type(record) = 'OBJECT'
), counted AS (
    SELECT feed, fetch_date, entry.key AS field,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type,
           total, feed_since, count(*) AS records
    FROM objects, LATERAL json_each(record) AS entry
    GROUP BY ALL
)
SELECT feed, fetch_date, field, json_type, records, records / total AS share,
       fetch_date > feed_since AND fetch_date = min(fetch_date) OVER (PARTITION BY feed, field, json_type) AS is_new
FROM counted
