"""Sessionize device events into periods of continuous wear separated by dropouts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from dayweave.models import heart
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming import spans
from dayweave.streaming.runner import AVAILABLE_NOW, Pace, maintain_table

SESSIONS_TABLE = "stream.wear_sessions"
MAX_SESSION_GAP = timedelta(minutes=5)

_SUM_COLUMNS = ["event_count", "bpm_count", "bpm_sum"]


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into one span per device and five-minute tumbling window.

    Events in the same window always belong to the same session. The aggregation combines map-side before
    the shuffle and leaves at most 288 rows per device per day to sort, regardless of event volume.
    """
    time_window = window("event_ts", f"{MAX_SESSION_GAP.seconds} seconds")
    partial_sessions = events.groupBy(
        "device_id", time_window["start"].alias("slot")
    ).agg(
        F.min("event_ts").alias("start"),
        F.max("event_ts").alias("end"),
        count("*").alias("event_count"),
        count("bpm").alias("bpm_count"),
        F.sum("bpm").alias("bpm_sum"),
    )
    return partial_sessions.drop("slot")


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge a device's spans wherever they overlap or are at most five minutes apart."""
    device_window = Window.partitionBy("device_id").orderBy("start")
    max_previous_end = F.max("end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "follows_gap", col("start") > max_previous_end + MAX_SESSION_GAP
        )
        .withColumn("session", count_if("follows_gap").over(device_window))
        .groupBy("device_id", "session")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
        .drop("session")
    )


def stream_wear_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each device's events, starting a new session after a gap of more than five minutes.

    A late event extends or merges the adjacent stored sessions, which are then replaced.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = spans.get_span_table(warehouse, SESSIONS_TABLE)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = build_partial_sessions(batch_df)
        stale_sessions = None
        if table.exists():
            partial_sessions = materialize(partial_sessions)
            stale_sessions = spans.read_overlapping_spans(
                table, spans.get_covered_slots(partial_sessions, MAX_SESSION_GAP)
            )
            partial_sessions = partial_sessions.unionByName(
                stale_sessions.select(partial_sessions.columns)
            )
        spans.replace_spans(
            table, stale_sessions, merge_partial_sessions(partial_sessions), batch_id
        )

    events = heart.timed_events(warehouse.event_log.stream(pace.batch_limit))
    return spans.get_current_spans(
        maintain_table(
            table, events.select("device_id", "event_ts", "bpm"), upsert_sessions, pace
        )
    ).select(
        "device_id",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        "event_count",
        heart.mean_rate(),
    )
