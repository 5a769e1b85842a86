SELECT group_name, topic_partition, next_offset
FROM consumer_offsets
QUALIFY row_number() OVER (
    PARTITION BY group_name, topic_partition ORDER BY next_offset IS NULL, committed_at DESC, next_offset DESC) = 1
