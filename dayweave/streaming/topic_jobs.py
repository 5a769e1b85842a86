"""Streaming topic jobs: event log ingestion, invalid message quarantine, running totals and publishing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, max_by, when, zeroifnull

from dayweave.sources.frames import create_empty_df
from dayweave.sources.schemas import EVENT_FIELDS, MESSAGE_KEY
from dayweave.sources.scratch import scratch_for_step
from dayweave.sources.topic import FolderTopic, Topic, input_topic
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming.messages import (
    decode,
    encode,
    build_log_entries,
    get_rejected_messages,
    with_parsed_fields,
)
from dayweave.streaming.runner import AVAILABLE_NOW, Pace, append_to_log, run

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "stream.rejected_messages"
RUNNING_TOTALS_TABLE = "stream.running_totals"


def running_totals(decoded: DataFrame) -> DataFrame:
    """Return each topic partition's accepted message count and latest accepted heart rate (0 if none)."""
    bpm_offset = when(col("accepted") & isnotnull("bpm"), col("msg_offset"))
    return decoded.groupBy("topic_partition").agg(
        count_if("accepted").alias("consumed_total"),
        zeroifnull(max_by("bpm", bpm_offset)).alias("last_bpm"),
    )


def _read_decoded_stream(
    warehouse: Warehouse, topic: Topic | None, pace: Pace
) -> DataFrame:
    return decode(
        (topic or input_topic(warehouse)).stream(warehouse.spark, pace.batch_limit)
    )


def _consume_to_log(warehouse: Warehouse, topic: Topic | None, pace: Pace) -> DataFrame:
    """Append the topic's accepted events to the warehouse event log and return all events consumed so far."""
    event_log = warehouse.event_log

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_for_step(warehouse.spark):
            event_log.append(batch_df)

    late_arrivals = event_log.latecomers(pace.batch_limit)
    accepted = (
        _read_decoded_stream(warehouse, topic, pace)
        .filter("accepted")
        .select(late_arrivals.columns)
    )
    run(
        accepted.union(late_arrivals).writeStream.foreachBatch(append_batch),
        event_log.folder,
        pace,
    )
    return event_log.consumed()


def stream_consume_to_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    log_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the topic, skip malformed messages and append the events to a durable log, exactly once.

    The default sink is the shared warehouse event log, which the sensor and all heart-rate jobs read. Set
    ``log_dir`` to write to a plain Parquet directory instead, where ids are unique only within a partition.
    In both cases the stored rows also include ``id`` and ``ingested_at``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    if log_dir:
        logged_events = append_to_log(
            build_log_entries(_read_decoded_stream(warehouse, topic, pace)),
            log_dir,
            pace,
        )
    else:
        logged_events = _consume_to_log(warehouse, topic, pace)
    return logged_events.select(*MESSAGE_KEY, *EVENT_FIELDS)


def stream_extend_heart_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append the topic's accepted events to the heart-rate log, with ids that increase across all partitions.

    Ids continue from the log's maximum id, ordered by batch and then by arrival at the broker. This runs
    the same stream as :func:`stream_consume_to_log`, but returns events keyed by id instead of message key.
    """
    return _consume_to_log(Warehouse(spark, data_dir, out_dir), topic, pace).select(
        "id", *EVENT_FIELDS
    )


def stream_rejected_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Quarantine exactly the messages that the log writer skips, with their rejection reason and payload bytes."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    rejected = get_rejected_messages(_read_decoded_stream(warehouse, topic, pace))
    return append_to_log(rejected, warehouse.path(QUARANTINE_TABLE), pace).select(
        *MESSAGE_KEY, "reason", "value_bytes"
    )


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each partition's accepted event count and latest heart rate across restarts.

    The state is only one row per partition, so it is kept in Spark's state store. Every batch writes and logs it.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(RUNNING_TOTALS_TABLE)
    totals = running_totals(_read_decoded_stream(warehouse, topic, pace))

    def write_totals(batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        table.replace(
            batch_df.observe(observation, F.sum("consumed_total").alias("events")),
            batch=batch_id,
        )
        log.info(
            "%s events consumed after batch %s",
            observation.get["events"] or 0,
            batch_id,
        )

    run(
        totals.writeStream.outputMode("complete").foreachBatch(write_totals),
        table.path,
        pace,
    )
    return table.read() if table.exists() else create_empty_df(spark, totals.schema)


def stream_publish_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    topic: Topic | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the stored events as JSON messages for replay, and return the messages read back from the sink.

    The sink is ``topic`` if given, otherwise a directory in the warehouse.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    sink = topic or FolderTopic(warehouse.path("stream.published_messages"))
    sink_dir = (
        sink.path
        if isinstance(sink, FolderTopic)
        else warehouse.path(f"stream.published_to.{sink.name}")
    )
    run(
        sink.publisher(encode(warehouse.event_log.stream(pace.batch_limit))),
        sink_dir,
        pace,
    )
    return with_parsed_fields(sink.retained(spark)).select(
        col("msg_value").cast("string").alias("message"),
        col("fields.timestamp").alias("timestamp_text"),
        "fields.event_type",
        col("fields.bpm").try_cast("int").alias("bpm"),
        "fields.device_id",
    )
