-- uses: decoded_messages
SELECT topic_partition, msg_offset, event_ts, event_type, bpm, device_id FROM decoded_messages WHERE reason IS NULL
