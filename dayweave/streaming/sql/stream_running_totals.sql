-- uses: decoded_messages
SELECT topic_partition, count(*) FILTER (reason IS NULL) AS consumed_total,
       coalesce(arg_max(bpm, msg_offset) FILTER (reason IS NULL AND bpm IS NOT NULL), 0) AS last_bpm
FROM decoded_messages
GROUP BY topic_partition
