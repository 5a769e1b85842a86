"""Join the heart-rate stream with the sleep tables and the push event stream."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    zeroifnull,
)

from dayweave.functions.parsing import wall_time
from dayweave.models import daily, feeds, heart
from dayweave.models.heart import DEVICE_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.operators.rows import union_all
from dayweave.operators.skew import left_join_salted
from dayweave.operators.sweeps import aggregate_within_radius
from dayweave.operators.upsert import build_deduplication_sql
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse
from dayweave.streaming import spans
from dayweave.streaming.readings_log import READING_COLUMNS, ReadingsLog
from dayweave.streaming.runner import AVAILABLE_NOW, Pace, maintain_table

ALERTS_TABLE = "stream.resting_rate_alerts"
PUSH_RATES_TABLE = "stream.push_heart_rate"

_BASELINE_DAYS = 7
_ALERT_FACTOR = 2
_PUSH_WINDOW_RADIUS = timedelta(minutes=15)
_PUSH_COLUMNS = ["event_id", "subject_id", "device_id", "time", "day"]


def compute_alert_baselines(sleep: DataFrame, subjects: DataFrame) -> DataFrame:
    """Average the resting rate over the previous 7 days per device, subject and day, ignoring missing days."""
    # There is one rate per subject and day here. Repartition before the explode to avoid shuffling 7x the rows.
    resting_rates = (
        daily.compute_resting_rates(sleep)
        .repartition("subject_id")
        .join(heart.get_device_subjects(subjects), "subject_id")
    )
    exploded = resting_rates.withColumn(
        "age", explode(lit(list(range(1, _BASELINE_DAYS + 1))))
    )
    grouped = exploded.groupBy(
        "subject_id", "device_id", date_add("day", "age").alias("day")
    )
    return grouped.agg(avg("resting_rate").alias("baseline_rate"))


def detect_rate_alerts(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per reading and subject where the heart rate exceeds twice the subject's baseline.

    Readings are prefiltered by the minimum threshold for their device and day, so few are joined to all
    of the device's subjects. Both joins are salted to handle skew from high-volume devices.
    """
    threshold = _ALERT_FACTOR * col("baseline_rate")
    min_thresholds = baselines.groupBy(DEVICE_DAY_KEY).agg(
        F.min(threshold).alias("lowest")
    )
    candidates = left_join_salted(
        readings, min_thresholds, DEVICE_DAY_KEY, crowded="left"
    ).filter(col("bpm") > col("lowest"))
    with_baselines = left_join_salted(
        materialize(candidates), baselines, DEVICE_DAY_KEY, crowded="left"
    )
    return with_baselines.filter(col("bpm") > threshold).select(
        "id", "subject_id", "event_ts", "bpm", "baseline_rate", "day"
    )


def aggregate_rates_around_pushes(pushes: DataFrame, readings: DataFrame) -> DataFrame:
    """For each push, aggregate its device's readings from 15 minutes before to 15 minutes after its ``time``."""
    reading_metrics = readings.select(
        "device_id",
        col("event_ts").alias("time"),
        lit(1).alias("bpm_count"),
        col("bpm").alias("bpm_sum"),
        col("bpm").alias("max_bpm"),
    )
    aggregations = {"bpm_count": F.sum, "bpm_sum": F.sum, "max_bpm": F.max}
    return aggregate_within_radius(
        reading_metrics, pushes, "device_id", _PUSH_WINDOW_RADIUS, aggregations
    )


def stream_resting_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Alert exactly once when a reading exceeds twice the subject's mean resting rate over the previous 7 days.

    Baselines are computed once at job startup, and each batch reads only the day partitions it needs.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(ALERTS_TABLE, "day")
    baselines_table = warehouse.table(f"{ALERTS_TABLE}_baselines", "day")
    baselines_table.replace(
        compute_alert_baselines(
            read_staging(warehouse, "sleep"), warehouse.input("subjects")
        )
    )

    def append_alerts(readings: DataFrame, batch_id: int) -> None:
        table.append(
            detect_rate_alerts(
                readings, baselines_table.read(baselines_table.partitions_of(readings))
            ),
            batch=batch_id,
        )

    events = warehouse.event_log.stream(pace.batch_limit)
    return maintain_table(
        table,
        heart.readings(events).select("id", *READING_COLUMNS),
        append_alerts,
        pace,
    ).drop("day")


def stream_push_heart_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate heart-rate readings within 15 minutes of each push, regardless of arrival order.

    Both streams run as one query, so they share one checkpoint. Each batch computes results for its new
    pushes and recomputes stored pushes near its new readings, using all readings received so far.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    dedup_sql = build_deduplication_sql("day, device_id, time, event_id", "batch DESC")
    table = warehouse.table(PUSH_RATES_TABLE, "day", order_by="time", fold=dedup_sql)
    readings_log = ReadingsLog(warehouse, f"{PUSH_RATES_TABLE}_readings")
    device_subjects = heart.get_device_subjects(warehouse.input("subjects"))

    def upsert_push_rates(batch: DataFrame, batch_id: int) -> None:
        readings = batch.filter(isnull("event_id"))
        new_pushes = (
            batch.filter(isnotnull("event_id"))
            .select("event_id", "subject_id", "time")
            .distinct()
        )
        pushes = new_pushes.join(device_subjects, "subject_id").withColumn(
            "day", to_date("time")
        )
        readings_log.add(readings, batch_id)
        if table.exists():
            stored_pushes = spans.read_rows_in_slots(
                table,
                spans.get_slots_around(readings, "event_ts", _PUSH_WINDOW_RADIUS),
                "time",
            )
            pushes = materialize(
                pushes.unionByName(stored_pushes.select(_PUSH_COLUMNS)).distinct()
            )
            readings = readings_log.within(
                spans.get_slots_around(pushes, "time", _PUSH_WINDOW_RADIUS)
            )
        else:
            pushes = materialize(pushes)
        updates = aggregate_rates_around_pushes(pushes, readings).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        table.append(table.gathered(updates), batch=batch_id)

    push_stream = feeds.filter_push_events(
        warehouse.input_stream("account_events", pace.batch_limit)
    ).select("event_id", "subject_id", expr(wall_time("created_at")).alias("time"))
    reading_stream = heart.readings(warehouse.event_log.stream(pace.batch_limit))
    combined_stream = union_all(
        [push_stream.filter(isnotnull("time")), reading_stream.select(READING_COLUMNS)]
    )
    return maintain_table(table, combined_stream, upsert_push_rates, pace).select(
        "event_id",
        "subject_id",
        col("time").alias("pushed_at"),
        zeroifnull("bpm_count").alias("readings"),
        heart.mean_rate(),
        "max_bpm",
    )
