SELECT device_id, count(*) AS event_count, count(*) FILTER (delay > 60) AS late_count,
       count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (event_ts < newest) AS out_of_order_count,
       max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS delay,
           max(event_ts) OVER (PARTITION BY device_id ORDER BY id) AS newest
    FROM heart_events
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
)
GROUP BY device_id
