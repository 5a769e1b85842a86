"""Resolve consumer group offsets and compute lag against the topic's end offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from dayweave.sources.topic import Topic, input_topic
from dayweave.sources.warehouse import Warehouse

_GROUP_PARTITION_KEY = ["group_name", "topic_partition"]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest non-null committed ``next_offset`` per group and partition, even if it is a rewind."""
    latest_commit = F.max(
        when(isnotnull("next_offset"), struct("committed_at", "next_offset"))
    )
    return commits.groupBy(_GROUP_PARTITION_KEY).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def resolve_start_offsets(
    offset_ranges: DataFrame, commits: DataFrame, group: str
) -> DataFrame:
    """Return a group's start offset per partition: the committed offset if in range, otherwise the earliest."""
    committed_offsets = get_committed_offsets(
        commits.filter(col("group_name") == group)
    )
    next_offset = col("next_offset")
    valid_offset = when(
        next_offset.between(col("first_offset"), col("end_offset")), next_offset
    )
    return offset_ranges.join(committed_offsets, "topic_partition", "left").select(
        "topic_partition",
        coalesce(valid_offset, "first_offset").alias("start_offset"),
        "end_offset",
    )


def partition_lag() -> Column:
    """Return a partition's lag, from the earliest offset if none is committed, or 0 if the end offset is unknown."""
    return greatest(col("end_offset") - coalesce("next_offset", "first_offset"), lit(0))


def compute_group_lags(offset_ranges: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's lag for every partition that has messages or a commit from that group."""
    groups = commits.agg(collect_set("group_name")).scalar()
    group_partitions = offset_ranges.withColumn("groups", groups).withColumn(
        "group_name", explode("groups")
    )
    lags = group_partitions.join(
        get_committed_offsets(commits), _GROUP_PARTITION_KEY, "full"
    ).select(
        *_GROUP_PARTITION_KEY,
        coalesce("next_offset", "first_offset").alias("next_offset"),
        "end_offset",
        partition_lag().alias("partition_lag"),
    )
    return lags.withColumn(
        "group_lag", F.sum("partition_lag").over(Window.partitionBy("group_name"))
    )


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
) -> DataFrame:
    """Report each consumer group's lag, per partition and in total."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return compute_group_lags(
        (topic or input_topic(warehouse)).extents(spark),
        warehouse.input("consumer_offsets"),
    )
