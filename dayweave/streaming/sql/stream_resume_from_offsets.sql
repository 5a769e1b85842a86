-- uses: decoded_messages, group_positions, partition_extents
WITH starts AS (
    SELECT topic_partition, end_offset,
           if(next_offset BETWEEN first_offset AND end_offset, next_offset, first_offset) AS start_offset
    FROM partition_extents
    LEFT JOIN (SELECT * FROM group_positions WHERE group_name = 'log_writer') USING (topic_partition)
)
SELECT topic_partition, start_offset, end_offset, count(*) FILTER (msg_offset >= start_offset) AS consumed,
       count(*) FILTER (msg_offset >= start_offset AND reason IS NULL) AS appended
FROM starts JOIN decoded_messages USING (topic_partition)
GROUP BY ALL
