SELECT topic_partition, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
FROM topic_messages
GROUP BY topic_partition
