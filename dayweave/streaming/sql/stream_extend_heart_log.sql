-- uses: decoded_messages
SELECT (SELECT ifnull(max(id), 0) FROM heart_events)
           + row_number() OVER (ORDER BY arrival NULLS FIRST, topic_partition, msg_offset) AS id,
       event_ts, event_type, bpm, device_id
FROM (
    SELECT *, max(broker_ts) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS arrival
    FROM decoded_messages
    WHERE reason IS NULL
)
