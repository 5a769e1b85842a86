-- uses: timed_events
SELECT DISTINCT device_id, event_ts, event_type, bpm FROM timed_events
