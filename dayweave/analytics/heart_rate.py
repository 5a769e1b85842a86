"""Batch reports on the heart-rate log, including joins with sleep and weather data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count_if,
    date_add,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    zeroifnull,
)

from dayweave.functions.measures import hours
from dayweave.functions.times import (
    MICROS_PER_SECOND,
    day_start,
    epoch_micros,
    floor_div,
    micros_between,
)
from dayweave.models import daily, heart
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.heart import DEVICE_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.operators.ordered import with_preceding_max, with_rolling_statistics
from dayweave.operators.rows import first_per_key, top_n_per_key
from dayweave.operators.sweeps import RangeSums
from dayweave.sources.warehouse import Warehouse

_LATE_THRESHOLD_SECONDS = 60
_MAX_OBSERVATION_AGE = timedelta(hours=24)


def build_arrival_report(events: DataFrame) -> DataFrame:
    """Count late, early (ingested before their event time) and out-of-order events per device."""
    timestamped_events = heart.timed_events(events).select(
        "device_id", "id", "event_ts", "ingested_at"
    )
    events_with_max_ts = with_preceding_max(
        timestamped_events, ["device_id"], "id", "event_ts", "newest_so_far"
    )
    return (
        events_with_max_ts.withColumn(
            "delay", micros_between("event_ts", "ingested_at") / MICROS_PER_SECOND
        )
        .groupBy("device_id")
        .agg(
            F.count("*").alias("event_count"),
            count_if(col("delay") > _LATE_THRESHOLD_SECONDS).alias("late_count"),
            count_if(col("delay") < 0).alias("early_count"),
            count_if(col("event_ts") < col("newest_so_far")).alias(
                "out_of_order_count"
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def join_daily_heart_rate_with_sleep(
    events: DataFrame, subjects: DataFrame, sleep: DataFrame
) -> DataFrame:
    """Join each subject's daily heart-rate stats with the longest sleep ending on that day and on the next."""
    bpm_aggs = [
        avg("bpm").alias("avg_bpm"),
        F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"),
    ]
    daily_device_stats = (
        heart.readings(events)
        .groupBy(DEVICE_DAY_KEY)
        .agg(F.count("*").alias("readings"), *bpm_aggs)
    )
    daily_sleep = daily.aggregate_daily(
        sleep, sleep_hours=hours(F.max("total_sleep_duration"))
    )
    # Both joins reuse ``daily_sleep`` unchanged, so Spark scans and shuffles the sleep table only once.
    return (
        heart.get_device_subjects(subjects)
        .join(daily_device_stats, "device_id")
        .withColumn("next_day", date_add("day", 1))
        .join(
            daily_sleep.toDF("subject_id", "next_day", "next_sleep_hours"),
            ["subject_id", "next_day"],
            "left",
        )
        .join(daily_sleep, SUBJECT_DAY_KEY, "left")
        .select(
            *SUBJECT_DAY_KEY,
            "readings",
            "avg_bpm",
            "min_bpm",
            "max_bpm",
            "sleep_hours",
            "next_sleep_hours",
        )
    )


def aggregate_heart_rate_by_weather(
    events: DataFrame, subjects: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate readings by subject and the weather condition as of each reading, with a 24-hour lookback.

    Each observation has a validity interval, whose readings are summed with a sweep line. Readings are
    therefore never duplicated, even with multiple subjects per device or observations per day.
    """
    points = heart.readings(events).select(
        *DEVICE_DAY_KEY,
        _to_time_key(col("event_ts")).alias("position"),
        lit(1).alias("readings"),
        "bpm",
    )
    range_sums = RangeSums(points, DEVICE_DAY_KEY, ["readings", "bpm"])
    subject_days = range_sums.extents.select(DEVICE_DAY_KEY).join(
        heart.get_device_subjects(subjects), "device_id"
    )
    interval_totals = range_sums.within(
        _build_observation_intervals(weather, subject_days)
    ).filter(col("readings") > 0)
    return interval_totals.groupBy(
        "subject_id", col("weather_main").alias("weather_condition")
    ).agg(
        F.sum("readings").alias("readings"),
        (F.sum("bpm") / F.sum("readings")).alias("avg_bpm"),
        (F.sum(col("temp_kelvin") * col("readings")) / F.sum("readings")).alias(
            "avg_temp_kelvin"
        ),
    )


def _to_time_key(timestamp: Column) -> Column:
    """Encode a timestamp as twice its epoch second, plus one if it has a fractional second.

    Observations fall on whole seconds, so this key orders readings against them exactly while limiting
    cardinality to 172,800 keys per device per day.
    """
    micros = epoch_micros(timestamp)
    return 2 * floor_div(micros, MICROS_PER_SECOND) + (
        micros % MICROS_PER_SECOND != 0
    ).cast("int")


def _build_observation_intervals(
    weather: DataFrame, subject_days: DataFrame
) -> DataFrame:
    """Build the time-key interval in which each observation is the latest, for each of ``subject_days``."""
    warmest_first = [desc("temp_kelvin"), asc_nulls_last("weather_main")]
    observations = first_per_key(
        daily.filter_valid_observations(weather), ["subject_id", "dt"], warmest_first
    )
    exploded_df = observations.withColumn(
        "day", explode(array("day", date_add("day", 1)))
    )
    next_start = lead("start").over(
        Window.partitionBy(SUBJECT_DAY_KEY).orderBy("start")
    )
    return (
        exploded_df.join(subject_days, SUBJECT_DAY_KEY)
        .withColumn("start", _to_time_key(col("dt")))
        .withColumn(
            "end", least(next_start, _to_time_key(col("dt") + _MAX_OBSERVATION_AGE) + 1)
        )
        .filter(col("end") > _to_time_key(day_start("day")))
        .drop("dt")
    )


def heart_log_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the event count, mean heart rate and maximum id of the whole event log."""
    events = Warehouse(spark, data_dir, out_dir).heart_log()
    return events.agg(
        F.count("*").alias("event_count"),
        avg("bpm").alias("avg_bpm"),
        zeroifnull(F.max("id")).alias("max_id"),
    )


def recent_heart_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    count: int = heart.RECENT_EVENT_LIMIT,
) -> DataFrame:
    """Return the events used by the live summary: the last ``count`` ingested (default 100), newest first."""
    return top_n_per_key(
        Warehouse(spark, data_dir, out_dir).heart_log_tail(count),
        [],
        [desc("id")],
        count,
    )


def late_event_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report late and out-of-order events per device, which helps detect clock skew."""
    return build_arrival_report(Warehouse(spark, data_dir, out_dir).heart_log())


def heart_rolling_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill rolling statistics for every event over its device's last 100 events, in arrival order."""
    events = Warehouse(spark, data_dir, out_dir).heart_log()
    device_events = events.filter(isnotnull("device_id")).select(
        "id", "device_id", "bpm"
    )
    summaries = with_rolling_statistics(
        device_events, ["device_id"], "id", "bpm", heart.RECENT_EVENT_LIMIT
    )
    return summaries.drop("bpm").withColumnRenamed("window_rows", "event_count")


def heart_daily_wellness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each subject's daily heart rate (streamed) with the preceding and following sleep (batch)."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    events = warehouse.heart_log()
    subjects = warehouse.input("subjects")
    return join_daily_heart_rate_with_sleep(
        events, subjects, read_staging(warehouse, "sleep")
    )


def heart_rate_by_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each subject's heart rate by the latest weather condition as of each reading."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    events = warehouse.heart_log()
    subjects = warehouse.input("subjects")
    return aggregate_heart_rate_by_weather(
        events, subjects, read_staging(warehouse, "weather")
    )
