"""Streams that append to day-partitioned tables: deduplicated events, window aggregates and current activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    isnotnull,
    posexplode,
    to_date,
    window,
)

from dayweave.models import feeds, heart
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import MODELS
from dayweave.operators.rows import first_per_key, join_null_safe
from dayweave.operators.upsert import build_deduplication_sql
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming import spans
from dayweave.streaming.runner import AVAILABLE_NOW, Pace, maintain_table

CLEAN_EVENTS_TABLE = "stream.clean_events"
HEART_WINDOWS_TABLE = "stream.heart_windows"
CURRENT_ACTIVITY_TABLE = "stream.current_activity"

_EVENT_DEDUP_KEY = ["device_id", "event_ts", "event_type", "bpm"]

_MERGE_WINDOWS_SQL = """
    SELECT device_id, window_start, day, sum(event_count) AS event_count, sum(bpm_count) AS bpm_count,
        sum(bpm_sum) AS bpm_sum, min(min_bpm) AS min_bpm, max(max_bpm) AS max_bpm
    FROM {rows} GROUP BY ALL
"""
_LATEST_ACTIVITY_SQL = build_deduplication_sql(
    "subject_id, day", "fetched_at DESC, response_id DESC, position DESC"
)


def compute_window_totals(events: DataFrame) -> DataFrame:
    """Compute mergeable partial aggregates per device over ten-minute windows that slide every five minutes."""
    window_start = window("event_ts", "10 minutes", "5 minutes")["start"].alias(
        "window_start"
    )
    totals = events.groupBy("device_id", window_start).agg(
        count("*").alias("event_count"),
        count("bpm").alias("bpm_count"),
        F.sum("bpm").alias("bpm_sum"),
        F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"),
    )
    return totals.withColumn("day", to_date("window_start"))


def parse_activity_responses(responses: DataFrame) -> DataFrame:
    """Parse valid activity responses into typed records with their positions, dropping records without a day."""
    metadata_columns = ["fetched_at", "response_id", "position"]
    records = feeds.ACTIVITY.good_responses(responses).select(
        "*", posexplode(feeds.ACTIVITY.records()).alias("position", "record")
    )
    dated_records = records.select("subject_id", "record.*", *metadata_columns).filter(
        isnotnull("day")
    )
    return dated_records.select(
        *(expr(sql).alias(name) for name, sql in MODELS["activity"].columns.items()),
        *metadata_columns,
    )


def get_latest_activity(records: DataFrame) -> DataFrame:
    """Return the last record of the latest response for each subject and day."""
    return first_per_key(
        records,
        SUBJECT_DAY_KEY,
        [desc("fetched_at"), desc("response_id"), desc("position")],
    )


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each distinct event once to the clean events table, dropping duplicates caused by redelivery.

    Duplicates share an event time, so each batch is compared only with stored events for the same devices
    and hours. Events without a device or timestamp cannot be identified and are dropped.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(CLEAN_EVENTS_TABLE, "day", order_by="event_ts")

    def append_new_events(events: DataFrame, batch_id: int) -> None:
        new_events = events.distinct().withColumn("day", to_date("event_ts"))
        if table.exists():
            new_events = materialize(new_events)
            stored_events = spans.read_rows_in_slots(
                table, spans.get_slots_around(new_events, "event_ts"), "event_ts"
            )
            new_events = join_null_safe(
                new_events, stored_events, _EVENT_DEDUP_KEY, "anti"
            )
        table.append(table.gathered(new_events), batch=batch_id)

    events = heart.timed_events(warehouse.event_log.stream(pace.batch_limit))
    return maintain_table(
        table, events.select(_EVENT_DEDUP_KEY), append_new_events, pace
    ).select(_EVENT_DEDUP_KEY)


def stream_heart_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain sliding ten-minute heart-rate statistics per device, including arbitrarily late events."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(HEART_WINDOWS_TABLE, "day", fold=_MERGE_WINDOWS_SQL)

    def append_window_totals(events: DataFrame, batch_id: int) -> None:
        table.append(table.gathered(compute_window_totals(events)), batch=batch_id)

    events = heart.timed_events(warehouse.event_log.stream(pace.batch_limit))
    windows = maintain_table(
        table, events.select("device_id", "event_ts", "bpm"), append_window_totals, pace
    )
    return windows.select(
        "device_id",
        "window_start",
        "event_count",
        heart.mean_rate(),
        "min_bpm",
        "max_bpm",
    )


def stream_activity_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest activity record per subject and day, regardless of response arrival order."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(CURRENT_ACTIVITY_TABLE, "day", fold=_LATEST_ACTIVITY_SQL)

    def upsert(records: DataFrame, batch_id: int) -> None:
        table.append(table.gathered(get_latest_activity(records)), batch=batch_id)

    records = parse_activity_responses(
        warehouse.input_stream("api_responses", pace.batch_limit)
    )
    return maintain_table(table, records, upsert, pace).select(
        *SUBJECT_DAY_KEY, "id", "steps", "activity_score", "fetched_at"
    )
