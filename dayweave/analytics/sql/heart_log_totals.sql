SELECT count(*) AS event_count, avg(bpm) AS avg_bpm, ifnull(max(id), 0) AS max_id FROM heart_events
