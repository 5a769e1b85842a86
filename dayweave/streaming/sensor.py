"""Cursor-based sensor that records a summary of the last 100 events whenever the event log has new ones.

The sensor polls every 30 seconds. Because each event has an ingestion time, all polls since the last
run are computed together, so backfilling months takes one job instead of one per poll.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, greatest, lit, max_by, when

from dayweave.functions.times import (
    EPOCH,
    MICROSECOND,
    timestamp_ntz_literal,
    time_bucket,
)
from dayweave.models.heart import RECENT_EVENT_LIMIT
from dayweave.operators.ordered import with_preceding_max, with_rolling_statistics
from dayweave.operators.rows import top_n_per_key
from dayweave.sources.event_log import EventLog
from dayweave.sources.frames import create_empty_df
from dayweave.sources.scratch import materialize
from dayweave.sources.table import Table
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SENSOR_RUNS_TABLE = "stream.sensor_runs"
POLL_INTERVAL = timedelta(seconds=30)

_RUN_SCHEMA = """
    poll_at timestamp_ntz, first_id bigint, last_id bigint, new_count bigint, run_key string,
    event_count bigint, avg_bpm double, max_bpm int, min_bpm int
"""


def build_summary_runs(
    events: DataFrame, cursor: int = 0, last_poll: datetime | None = None
) -> DataFrame:
    """Return one run per poll that advances the cursor, summarising the 100 highest ids up to the new cursor.

    Only the last 100 events up to ``cursor`` are needed as history. Events that appear after ``last_poll``
    are picked up no earlier than the next poll, regardless of their ingestion time.
    """
    new_events = events.filter(col("id") > cursor).select(
        _first_visible_poll(last_poll).alias("poll"), "id", "bpm"
    )
    polls = _aggregate_polls(new_events, cursor)

    previous_events = top_n_per_key(
        events.filter(col("id") <= cursor).select("id", "bpm"),
        [],
        [desc("id")],
        RECENT_EVENT_LIMIT,
    )
    rates = materialize(
        _select_events_to_summarise(new_events, polls).unionByName(previous_events)
    )
    summaries = with_rolling_statistics(rates, [], "id", "bpm", RECENT_EVENT_LIMIT)
    runs = polls.filter(col("last_id") > col("cursor")).join(
        summaries, col("last_id") == col("id")
    )
    return runs.select(
        _poll_time(col("poll")).alias("poll_at"),
        (col("cursor") + 1).alias("first_id"),
        "last_id",
        (col("last_id") - col("cursor")).alias("new_count"),
        concat(lit("streaming-"), col("last_id").cast("string")).alias("run_key"),
        col("window_rows").alias("event_count"),
        F.round("avg_bpm", 1).alias("avg_bpm"),
        "max_bpm",
        "min_bpm",
    )


def _first_visible_poll(last_poll: datetime | None) -> Column:
    """Return the index of the first poll at which an event is visible."""
    poll_index = time_bucket(col("ingested_at") - MICROSECOND, POLL_INTERVAL) + 1
    return (
        poll_index
        if last_poll is None
        else greatest(
            poll_index, time_bucket(timestamp_ntz_literal(last_poll), POLL_INTERVAL) + 1
        )
    )


def _poll_time(poll_index: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + poll_index * lit(POLL_INTERVAL)


def _aggregate_polls(new_events: DataFrame, cursor: int) -> DataFrame:
    """Return the event count, id range and preceding ``cursor`` for each poll that has events."""
    poll_stats = new_events.groupBy("poll").agg(
        count("*").alias("events"),
        F.min("id").alias("lowest_id"),
        F.max("id").alias("last_id"),
    )
    return with_preceding_max(
        materialize(poll_stats), [], "poll", "last_id", "cursor"
    ).fillna({"cursor": cursor})


def _select_events_to_summarise(new_events: DataFrame, polls: DataFrame) -> DataFrame:
    """Return ``id`` and ``bpm`` for a superset of the new events that any summary covers.

    Only the 100 highest ids past the cursor in each poll are ever summarised. On a high-volume log that
    is a tiny fraction, so the rest are pruned before the shuffle. Out-of-order events with an id below the
    cursor can belong to an earlier summary and are always kept.
    """
    out_of_order_polls = polls.filter(col("lowest_id") < col("cursor")).select(
        "poll", "cursor"
    )
    out_of_order_id = when(col("id") < col("cursor"), col("id"))
    flagged_events = new_events.join(
        materialize(out_of_order_polls), "poll", "left"
    ).withColumn("straggler", out_of_order_id)
    return top_n_per_key(
        flagged_events, ["poll", "straggler"], [desc("id")], RECENT_EVENT_LIMIT
    ).select("id", "bpm")


def read_events_from_last_summary(
    event_log: EventLog, progress: dict[str, Any]
) -> DataFrame:
    """Read the log starting at the first event of the last summary, skipping older history."""
    return event_log.read_from(progress["tail_from"]) if progress else event_log.read()


def _record_runs(table: Table, event_log: EventLog) -> None:
    progress = table.progress
    events = read_events_from_last_summary(event_log, progress)
    cursor = progress.get("cursor", 0)
    last_poll = datetime.fromisoformat(progress["last_poll"]) if progress else None
    recent_events = top_n_per_key(
        events.select("id", "ingested_at"), [], [desc("id")], RECENT_EVENT_LIMIT
    )
    # The final run belongs to the poll that picks up the highest id.
    final_poll_time = _poll_time(max_by(_first_visible_poll(last_poll), "id"))
    tail_start_id, last_id, polled_at = recent_events.agg(
        F.min("id"), F.max("id"), final_poll_time
    ).first()
    if last_id is None or last_id <= cursor:
        return
    runs = build_summary_runs(events, cursor, last_poll)
    table.append(
        runs, cursor=last_id, tail_from=tail_start_id, last_poll=polled_at.isoformat()
    )


def sensor_summary_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record a summary run for every poll since the stored cursor that found new events; return all runs.

    The runs and the cursor are committed atomically, so no run is ever repeated. The job is a no-op if
    the event log does not exist yet.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(SENSOR_RUNS_TABLE)
    if warehouse.event_log.exists():
        _record_runs(table, warehouse.event_log)
    else:
        log.info("There is no event log yet, so the sensor has nothing to do")
    return table.read() if table.exists() else create_empty_df(spark, _RUN_SCHEMA)
