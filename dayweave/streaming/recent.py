"""Live summaries of the last 100 events to arrive, for the whole log and for each device.

Each summary stores the events it covers in a ``tail`` array. Merging a batch keeps the latest events
from the stored tail and the batch combined, so the result does not depend on batch order.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, desc, inline, lit, struct, when

from dayweave.failures import DATA_ERRORS, summarize_error, is_table_read_error
from dayweave.functions.times import format_iso_utc, format_range_label, utc_now
from dayweave.models.heart import RECENT_EVENT_LIMIT
from dayweave.operators.rows import top_n_per_key
from dayweave.sources.frames import create_empty_df
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming.runner import NO_BATCH_ID, AVAILABLE_NOW, Pace, maintain_table

log = logging.getLogger(__name__)

RECENT_SUMMARY_TABLE = "stream.recent_summary"
DEVICE_SUMMARIES_TABLE = "stream.device_summaries"

_METRIC_COLUMNS = ["avg_bpm", "max_bpm", "min_bpm", "earliest", "latest"]

_BPM_VALUES_SQL = "array_compact(tail.bpm)"
_TAIL_SUMMARY_EXPRS = [
    "CAST(size(tail) AS BIGINT) AS event_count",
    "array_max(tail.id) AS last_id",
    f"round(try_divide(aggregate({_BPM_VALUES_SQL}, 0L, (total, rate) -> total + rate), size({_BPM_VALUES_SQL})), 1) AS avg_bpm",
    "array_max(tail.bpm) AS max_bpm",
    "array_min(tail.bpm) AS min_bpm",
    "array_min(tail.event_ts) AS earliest",
    "array_max(tail.event_ts) AS latest",
]
_MERGE_TAILS_SQL = f"""
    SELECT *, {", ".join(_TAIL_SUMMARY_EXPRS)} FROM (
        SELECT device_id, slice(sort_array(flatten(collect_list(tail)), false), 1, {RECENT_EVENT_LIMIT}) AS tail
        FROM {{rows}} GROUP BY device_id
    )
"""


def collect_recent_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the events with the highest ids into a ``tail`` array per key, or one row if ``keys`` is empty."""
    recent_events = top_n_per_key(events, keys, [desc("id")], RECENT_EVENT_LIMIT)
    return recent_events.groupBy(*keys).agg(
        collect_list(struct("id", "event_ts", "bpm")).alias("tail")
    )


def with_summary(df: DataFrame) -> DataFrame:
    """Add the event count, highest id, heart-rate statistics and time range of each ``tail``."""
    return df.selectExpr("*", *_TAIL_SUMMARY_EXPRS)


def _build_labelled_summary(tail: DataFrame, status: Column) -> DataFrame:
    time_range = format_range_label(
        format_iso_utc(col("earliest")), format_iso_utc(col("latest")), " -> "
    )
    labels = {
        "status": status,
        "time_range": time_range,
        "computed_at": format_iso_utc(utc_now()),
    }
    return with_summary(tail).withColumns(labels)


def stream_recent_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a summary of the last 100 events to arrive, regardless of device, type or event time.

    ``status`` is ``ok``, ``empty`` if the log has no events, ``no_data`` if the log does not exist, or
    ``error`` if a log file cannot be read. A read error ends the run and keeps the last known metrics.
    The stored row also records when it was computed.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(RECENT_SUMMARY_TABLE)
    empty_events = create_empty_df(spark, INPUT_TABLES["heart_events"]).select(
        "id", "event_ts", "bpm"
    )

    def write_summary(events: DataFrame, status: Column, batch_id: int) -> None:
        if table.exists():
            events = events.unionByName(table.read().select(inline("tail")))
        table.replace(
            _build_labelled_summary(collect_recent_events(events, []), status),
            batch=batch_id,
        )

    def update_summary(events: DataFrame, batch_id: int) -> None:
        write_summary(
            events, when(col("event_count") > 0, "ok").otherwise("empty"), batch_id
        )

    def run_stream() -> DataFrame:
        try:
            return maintain_table(
                table,
                warehouse.event_log.stream(pace.batch_limit).select(
                    empty_events.columns
                ),
                update_summary,
                pace,
            )
        except DATA_ERRORS as error:
            if not is_table_read_error(error):
                raise
            log.error("The event log cannot be read: %s", summarize_error(error))
            write_summary(
                empty_events, lit("error"), table.progress.get("batch", NO_BATCH_ID)
            )
            return table.read()

    summary = (
        run_stream()
        if warehouse.event_log.exists()
        else _build_labelled_summary(
            collect_recent_events(empty_events, []), lit("no_data")
        )
    )
    return summary.select("status", "event_count", *_METRIC_COLUMNS, "time_range")


def stream_device_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a summary of each device's last 100 events. Events with a null device id form one group.

    Each batch appends its own ``tail`` per device, which the table merges with those already stored.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(DEVICE_SUMMARIES_TABLE, fold=_MERGE_TAILS_SQL)

    def append_summaries(events: DataFrame, batch_id: int) -> None:
        table.append(
            with_summary(collect_recent_events(events, ["device_id"])), batch=batch_id
        )

    events = warehouse.event_log.stream(pace.batch_limit).select(
        "device_id", "id", "event_ts", "bpm"
    )
    return maintain_table(table, events, append_summaries, pace).select(
        "device_id", "event_count", "last_id", *_METRIC_COLUMNS
    )
