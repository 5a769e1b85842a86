-- uses: group_positions, partition_extents
WITH watched AS (
    SELECT group_name, topic_partition FROM group_positions
    UNION
    SELECT unnest((SELECT list(DISTINCT group_name) FROM group_positions)), topic_partition FROM partition_extents
), lags AS (
    SELECT group_name, topic_partition, coalesce(p.next_offset, first_offset) AS next_offset, end_offset,
           greatest(coalesce(end_offset - coalesce(p.next_offset, first_offset), 0), 0) AS partition_lag
    FROM watched
    LEFT JOIN group_positions AS p USING (group_name, topic_partition)
    LEFT JOIN partition_extents USING (topic_partition)
)
SELECT *, (sum(partition_lag) OVER (PARTITION BY group_name))::BIGINT AS group_lag FROM lags
