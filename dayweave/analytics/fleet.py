"""Device fleet estimates. Each uses a single scan and shuffles partial aggregates instead of raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    sequence,
    to_date,
    when,
)

from dayweave.functions.sketches import QUANTILES, build_hll_sketch
from dayweave.functions.times import week_start
from dayweave.models import heart
from dayweave.sources.warehouse import Warehouse

_ACTIVE_WINDOW_DAYS = (1, 7, 28)

# The threshold is midway between 0.5% and 1% of a week's events. With this many counters the error is
# below 0.05% of the weekly total, so every device at 1% or more is reported and none under 0.5% is.
_HEAVY_HITTER_MIN_SHARE = 0.0075
_SKETCH_COUNTERS = 10_000


def compute_bpm_quantiles(events: DataFrame) -> DataFrame:
    """Compute BPM quantiles per device, plus an overall row with a null ``device_id``.

    BPM is an integer with low cardinality per device. Its value counts are mergeable like a sketch, but
    are smaller and faster to build, and give exact quantiles.
    """
    valid_events = events.filter(isnotnull("device_id") & isnotnull("bpm"))
    device_bpm_counts = valid_events.groupBy("device_id", "bpm").count()
    counts = device_bpm_counts.groupingSets(
        [["device_id", "bpm"], ["bpm"]], "device_id", "bpm"
    ).agg(F.sum("count").alias("count"))
    device_window = Window.partitionBy("device_id")
    cumulative_share = F.sum("count").over(device_window.orderBy("bpm")) / F.sum(
        "count"
    ).over(device_window)
    quantiles = [
        F.min(when(col("reached") >= q, col("bpm"))).alias(name)
        for name, q in QUANTILES.items()
    ]
    return (
        counts.withColumn("reached", cumulative_share)
        .groupBy("device_id")
        .agg(F.sum("count").alias("readings"), *quantiles)
    )


def estimate_active_devices(events: DataFrame) -> DataFrame:
    """For each day with events, count them and estimate distinct devices over the trailing 1, 7 and 28 days."""
    daily_sketches = (
        heart.timed_events(events)
        .groupBy(to_date("event_ts").alias("seen_on"))
        .agg(
            count("*").alias("events"),
            build_hll_sketch(col("device_id")).alias("devices"),
        )
    )
    exploded_df = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(_ACTIVE_WINDOW_DAYS) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < window_days, col("devices")))
        ).alias(f"devices_{window_days}d")
        for window_days in _ACTIVE_WINDOW_DAYS
    ]
    return (
        exploded_df.groupBy(date_add("seen_on", "age").alias("day"))
        .agg(
            F.max(when(col("age") == 0, col("events"))).alias("event_count"), *estimates
        )
        .filter(isnotnull("event_count"))
    )


def find_heavy_hitter_devices(events: DataFrame) -> DataFrame:
    """Find devices that account for about 1% or more of the events ingested in each week."""
    top_k = call_function(
        "approx_top_k",
        col("device_id"),
        lit(int(1 / _HEAVY_HITTER_MIN_SHARE) * 2),
        lit(_SKETCH_COUNTERS),
    )
    weekly_df = (
        events.filter(isnotnull("device_id"))
        .groupBy(week_start("ingested_at").alias("week_start"))
        .agg(top_k.alias("top"), count("*").alias("week_events"))
    )
    candidates = weekly_df.select(
        "week_start", inline("top").alias("device_id", "event_estimate"), "week_events"
    )
    return candidates.filter(
        col("event_estimate") >= _HEAVY_HITTER_MIN_SHARE * col("week_events")
    )


def approx_bpm_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report three heart-rate quantiles for each device and for the whole log."""
    return compute_bpm_quantiles(Warehouse(spark, data_dir, out_dir).heart_log())


def approx_active_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate within 5% how many devices were active each day and in the trailing 7 and 28 days."""
    return estimate_active_devices(Warehouse(spark, data_dir, out_dir).heart_log())


def approx_heavy_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each week's heavy-hitter devices in the event log."""
    return find_heavy_hitter_devices(Warehouse(spark, data_dir, out_dir).heart_log())
