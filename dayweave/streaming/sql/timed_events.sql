SELECT * FROM heart_events WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
