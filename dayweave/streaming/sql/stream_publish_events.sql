SELECT json_object('timestamp', timestamp_text, 'event_type', event_type, 'bpm', bpm, 'device_id', device_id)::VARCHAR
           AS message, *
FROM (
    SELECT strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp_text, event_type, bpm, device_id
    FROM heart_events
)
