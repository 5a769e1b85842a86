WITH polls AS (
    SELECT time_bucket(INTERVAL 30 SECOND, ingested_at - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECOND AS poll_at,
           max(id) AS last_id
    FROM heart_events
    GROUP BY ALL
), runs AS (
    SELECT *, greatest(0, max(last_id) OVER (ORDER BY poll_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                  AS seen
    FROM polls
    QUALIFY last_id > seen
), summaries AS (
    SELECT id, count(*) OVER recent AS event_count,
           round(10 * sum(bpm) OVER recent / count(bpm) OVER recent) / 10 AS avg_bpm,
           max(bpm) OVER recent AS max_bpm, min(bpm) OVER recent AS min_bpm
    FROM heart_events
    WINDOW recent AS (ORDER BY id ROWS 99 PRECEDING)
)
SELECT poll_at, seen + 1 AS first_id, last_id, last_id - seen AS new_count, 'streaming-' || last_id AS run_key,
       event_count, avg_bpm, max_bpm, min_bpm
FROM runs JOIN summaries ON id = last_id
