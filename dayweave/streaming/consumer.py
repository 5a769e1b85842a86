"""Event log consumer that tracks its own offsets, so it can be resumed and monitored per consumer group."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from dayweave.functions.times import utc_now
from dayweave.sources.frames import create_empty_df, create_local_df
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.scratch import scratch_for_step
from dayweave.sources.table import Table
from dayweave.sources.topic import KafkaTopic, Topic, input_topic, get_offset_ranges
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming.messages import decode
from dayweave.streaming.offsets import partition_lag, resolve_start_offsets
from dayweave.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    is_batch_pending,
    maintain_table,
    start,
)

log = logging.getLogger(__name__)

PROGRESS_REPORTS_TABLE = "stream.progress_reports"


class GroupConsumer:
    """Appends a consumer group's accepted events to the event log, then commits the group's offsets.

    Log appends are idempotent. If the job stops between the two writes, the replayed batch updates the
    offsets without duplicating events in the log.
    """

    def __init__(self, warehouse: Warehouse, group: str) -> None:
        self.events = warehouse.event_log
        self.offsets = warehouse.table(f"stream.{group}_offsets")

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.offsets, batch_id):
            return
        decoded = decode(messages).drop("msg_value", "fields").persist()
        try:
            with scratch_for_step(self.offsets.spark):
                self.events.append(decoded.filter("accepted"))
            self.offsets.replace(
                _aggregate_partition_stats(
                    _to_message_stats(decoded).unionByName(self.standing())
                ),
                batch=batch_id,
            )
        finally:
            decoded.unpersist()

    def standing(self) -> DataFrame:
        """Return ``next_offset``, ``consumed``, ``appended`` and ``last_bpm`` for each partition read so far."""
        if self.offsets.exists():
            return self.offsets.read()
        return _to_message_stats(
            decode(create_empty_df(self.offsets.spark, INPUT_TABLES["topic_messages"]))
        )


def _to_message_stats(decoded: DataFrame) -> DataFrame:
    has_bpm = col("accepted") & isnotnull("bpm")
    return decoded.select(
        "topic_partition",
        col("msg_offset").alias("first_read_offset"),
        (col("msg_offset") + 1).alias("next_offset"),
        lit(1).cast("bigint").alias("consumed"),
        col("accepted").cast("bigint").alias("appended"),
        when(has_bpm, col("msg_offset")).alias("last_rate_offset"),
        when(has_bpm, col("broker_ts")).alias("last_rate_at"),
        when(has_bpm, col("bpm")).alias("last_bpm"),
    )


def _aggregate_partition_stats(stats: DataFrame) -> DataFrame:
    return stats.groupBy("topic_partition").agg(
        F.min("first_read_offset").alias("first_read_offset"),
        *(F.max(name).alias(name) for name in ("next_offset", "last_rate_offset")),
        *(F.sum(name).alias(name) for name in ("consumed", "appended")),
        *(
            max_by(name, "last_rate_offset").alias(name)
            for name in ("last_rate_at", "last_bpm")
        ),
    )


def track_offset_ranges(table: Table, topic: Topic) -> DataFrame:
    """Return the topic's current offset ranges. For a file-based topic, each call reads only new offsets."""
    if isinstance(topic, KafkaTopic):
        return topic.extents(table.spark)

    def update_offset_ranges(messages: DataFrame, batch_id: int) -> None:
        if table.exists():
            boundary_offsets = explode(
                array("first_offset", col("end_offset") - 1)
            ).alias("msg_offset")
            messages = messages.unionByName(
                table.read().select("topic_partition", boundary_offsets)
            )
        table.replace(get_offset_ranges(messages), batch=batch_id)

    return maintain_table(
        table,
        topic.stream(table.spark).select("topic_partition", "msg_offset"),
        update_offset_ranges,
        AVAILABLE_NOW,
    )


def build_progress_report(
    offset_ranges: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Return one row with a consumer's read and accepted counts, lag, and latest heart rate by broker time."""
    arrival_order = when(
        isnotnull("last_bpm"), struct("last_rate_at", "topic_partition")
    )
    return offset_ranges.join(partition_stats, "topic_partition", "full").agg(
        zeroifnull(F.sum("consumed")).alias("messages_read"),
        zeroifnull(F.sum("appended")).alias("consumed_total"),
        zeroifnull(F.sum(partition_lag())).alias("lag"),
        zeroifnull(max_by("last_bpm", arrival_order)).alias("last_bpm"),
    )


def stream_resume_from_offsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    group: str = "log_writer",
    topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Resume a consumer group from its committed offsets, ingest its backlog and return per-partition stats.

    The start offsets are fixed on the first run, so the counts cover the whole catch-up even across
    restarts.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    topic = topic or input_topic(warehouse)
    consumer = GroupConsumer(warehouse, group)
    start_offsets_table = warehouse.table(f"stream.{group}_takeover")
    if not start_offsets_table.exists():
        start_offsets_table.replace(
            resolve_start_offsets(
                topic.extents(spark), warehouse.input("consumer_offsets"), group
            )
        )
    start_offsets = start_offsets_table.read()
    # Safe to collect: there is only one offset per topic partition.
    unread_messages = topic.stream(
        spark,
        pace.batch_limit,
        dict(start_offsets.select("topic_partition", "start_offset").collect()),
    )
    partition_stats = maintain_table(
        consumer.offsets, unread_messages, consumer.consume, pace
    )
    return start_offsets.join(partition_stats, "topic_partition", "full").select(
        "topic_partition",
        coalesce("start_offset", "first_read_offset").alias("start_offset"),
        greatest("end_offset", "next_offset").alias("end_offset"),
        zeroifnull("consumed").alias("consumed"),
        zeroifnull("appended").alias("appended"),
    )


def stream_live_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
    report_seconds: float = 30,
) -> DataFrame:
    """Run the consumer and report its event count, lag and latest heart rate every ``report_seconds``.

    Reporting continues during long batches and while the topic is idle, with a final report when the query
    ends. Reports are logged, stored with a timestamp, and returned ordered by report number.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    topic = topic or input_topic(warehouse)
    consumer = GroupConsumer(warehouse, "live")
    reports_table = warehouse.table(PROGRESS_REPORTS_TABLE)

    def report_progress() -> None:
        report_number = reports_table.progress.get("report", 0) + 1
        metrics = build_progress_report(
            track_offset_ranges(warehouse.table("stream.topic_extents"), topic),
            consumer.standing(),
        )
        report = metrics.select(
            lit(report_number).alias("report"), "*", utc_now().alias("reported_at")
        )
        row = report.first()
        reports_table.append(
            create_local_df(spark, [row], report.schema), report=report_number
        )
        log.info(
            "Consumed %s events, lag %s, last rate %s",
            row.consumed_total,
            row.lag,
            row.last_bpm,
        )

    writer = topic.stream(spark, pace.batch_limit).writeStream.foreachBatch(
        consumer.consume
    )
    query = start(writer, consumer.offsets.path, pace)
    try:
        while not query.awaitTermination(report_seconds):
            report_progress()
    finally:
        query.stop()
    report_progress()
    return reports_table.read().drop("reported_at").orderBy("report")
