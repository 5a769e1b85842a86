"""Detect episodes of sustained high heart rate."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, lead, when

from dayweave.functions.times import time_bucket
from dayweave.models import heart
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming import spans
from dayweave.streaming.readings_log import READING_COLUMNS, ReadingsLog
from dayweave.streaming.runner import AVAILABLE_NOW, Pace, maintain_table

EPISODES_TABLE = "stream.elevated_episodes"

ELEVATED_BPM_THRESHOLD = 120
MAX_READING_GAP = timedelta(minutes=2)
MIN_READINGS = 5

# Readings are sorted per device and time slice. Any duration of at least MAX_READING_GAP works.
_SLICE_DURATION = MAX_READING_GAP
# How far a run with too few readings to be stored can extend from a new reading.
_MAX_SHORT_RUN_DURATION = (MIN_READINGS - 1) * MAX_READING_GAP


def elevated_episodes(readings: DataFrame) -> DataFrame:
    """Return runs of at least five consecutive readings above 120 bpm with no gap over two minutes."""
    runs = _find_runs_within_slices(_filter_elevated_slices(readings))
    return _merge_runs_across_slices(runs).filter(col("readings") >= MIN_READINGS)


def _filter_elevated_slices(readings: DataFrame) -> DataFrame:
    """Add ``slice`` and drop slices with no elevated reading (the majority), as they cannot contain a run."""
    sliced_readings = readings.withColumn(
        "slice", time_bucket("event_ts", _SLICE_DURATION)
    )
    elevated_slices = materialize(
        sliced_readings.filter(col("bpm") > ELEVATED_BPM_THRESHOLD)
        .select("device_id", "slice")
        .distinct()
    )
    return sliced_readings.join(elevated_slices, elevated_slices.columns, "semi")


def _find_runs_within_slices(readings: DataFrame) -> DataFrame:
    """Find the elevated runs in each slice, flagging those that include its first or last reading."""
    deduplicated = readings.groupBy("device_id", "slice", "event_ts").agg(
        F.max("bpm").alias("bpm")
    )
    slice_window = Window.partitionBy("device_id", "slice").orderBy("event_ts")
    previous_time = lag("event_ts").over(slice_window)
    breaks_run = (col("bpm") <= ELEVATED_BPM_THRESHOLD) | (
        col("event_ts") > previous_time + MAX_READING_GAP
    )
    return (
        deduplicated.withColumns(
            {
                "breaks_run": breaks_run,
                "opens_slice": previous_time.isNull(),
                "closes_slice": lead("event_ts").over(slice_window).isNull(),
            }
        )
        .withColumn("run", count_if("breaks_run").over(slice_window))
        .filter(col("bpm") > ELEVATED_BPM_THRESHOLD)
        .groupBy("device_id", "slice", "run")
        .agg(
            F.min("event_ts").alias("start"),
            F.max("event_ts").alias("end"),
            count("*").alias("readings"),
            F.max("bpm").alias("peak_bpm"),
            bool_or("opens_slice").alias("opens_slice"),
            bool_or("closes_slice").alias("closes_slice"),
        )
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    # Only runs at a slice boundary (at most two per slice) can merge, so only they share a device-wide window partition.
    interior_slice = when(~col("opens_slice") & ~col("closes_slice"), col("slice"))
    merge_window = Window.partitionBy("device_id", "lane").orderBy("start")
    is_within_gap = col("start") <= lag("end").over(merge_window) + MAX_READING_GAP
    continues_run = (
        col("opens_slice") & lag("closes_slice").over(merge_window) & is_within_gap
    )
    return (
        runs.withColumn("lane", interior_slice)
        .withColumn("continues", continues_run)
        .withColumn("episode", count_if(~col("continues")).over(merge_window))
        .groupBy("device_id", "lane", "episode")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("readings").alias("readings"),
            F.max("peak_bpm").alias("peak_bpm"),
        )
        .drop("lane", "episode")
    )


def stream_elevated_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Detect sustained high heart rate per device as readings arrive.

    A late reading can extend, merge or split episodes, so each batch recomputes the episodes in the hours
    it affects, using the readings from those hours and any other hours that the episodes span.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = spans.get_span_table(warehouse, EPISODES_TABLE)
    readings_log = ReadingsLog(warehouse, f"{EPISODES_TABLE}_readings")

    def update_episodes(readings: DataFrame, batch_id: int) -> None:
        readings_log.add(readings, batch_id)
        if not table.exists():
            spans.replace_spans(table, None, elevated_episodes(readings), batch_id)
            return
        affected_slots = spans.get_slots_around(
            readings, "event_ts", _MAX_SHORT_RUN_DURATION
        )
        stale_episodes = spans.read_overlapping_spans(table, affected_slots)
        slots_to_read = materialize(
            affected_slots.unionByName(
                spans.get_covered_slots(stale_episodes)
            ).distinct()
        )
        spans.replace_spans(
            table,
            stale_episodes,
            spans.filter_overlapping_spans(
                elevated_episodes(readings_log.within(slots_to_read)), affected_slots
            ),
            batch_id,
        )

    readings = heart.readings(warehouse.event_log.stream(pace.batch_limit))
    return spans.get_current_spans(
        maintain_table(table, readings.select(READING_COLUMNS), update_episodes, pace)
    ).select(
        "device_id",
        col("start").alias("started_at"),
        col("end").alias("ended_at"),
        "readings",
        "peak_bpm",
    )
