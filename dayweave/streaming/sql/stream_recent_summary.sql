SELECT if(count(*) > 0, 'ok', 'empty') AS status, count(*) AS event_count,
       round(10 * sum(bpm) / count(bpm)) / 10 AS avg_bpm, max(bpm) AS max_bpm, min(bpm) AS min_bpm,
       min(event_ts) AS earliest, max(event_ts) AS latest,
       strftime(earliest, '%Y-%m-%dT%H:%M:%S.%fZ') || ' -> ' || strftime(latest, '%Y-%m-%dT%H:%M:%S.%fZ')
           AS time_range
FROM (SELECT * FROM heart_events QUALIFY row_number() OVER (ORDER BY id DESC) <= 100)
