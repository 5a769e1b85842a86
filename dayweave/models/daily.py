"""Reduce staging tables to one row per subject and day for use in marts and analyses.

All transformations here reduce rows before shuffling. Each subject then has at most one row per calendar day,
regardless of its raw row count, so downstream windows partitioned by subject are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    lower,
    to_date,
)

from dayweave.functions.measures import (
    AIR_KELVIN_BOUNDS,
    DAILY_STEPS_BOUNDS,
    NIGHT_SECONDS_BOUNDS,
    RESTING_BPM_BOUNDS,
    SCORE_BOUNDS,
    hours,
)
from dayweave.operators.rows import with_pushdown_barrier, first_per_key

SUBJECT_DAY_KEY = ["subject_id", "day"]


def aggregate_daily(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by subject and non-null day, dropping rows where every aggregate is null."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    dated_df = with_pushdown_barrier(df, "day").filter(isnotnull("day"))
    return (
        dated_df.groupBy(SUBJECT_DAY_KEY)
        .agg(*agg_exprs)
        .dropna(how="all", subset=list(aggregates))
    )


def select_main_sleep(sleep: DataFrame) -> DataFrame:
    """Select the longest session per day, including null days, and use its efficiency as ``sleep_score``."""
    order = [
        desc_nulls_last("total_sleep_duration"),
        asc_nulls_last("id"),
        desc_nulls_last("efficiency"),
    ]
    return first_per_key(sleep, SUBJECT_DAY_KEY, order).select(
        *SUBJECT_DAY_KEY,
        col("efficiency").alias("sleep_score"),
        hours(col("total_sleep_duration")).alias("sleep_hours"),
    )


def nights(sleep: DataFrame) -> DataFrame:
    """Return each day's longest valid session duration as ``sleep_hours``. Short naps are excluded."""
    return aggregate_daily(
        sleep,
        sleep_hours=hours(F.max(NIGHT_SECONDS_BOUNDS.keep("total_sleep_duration"))),
    )


def compute_resting_rates(sleep: DataFrame) -> DataFrame:
    """Return each day's lowest valid heart rate during sleep as ``resting_rate``."""
    return aggregate_daily(
        sleep, resting_rate=F.min(RESTING_BPM_BOUNDS.keep("hr_lowest"))
    )


def readiness(sleep: DataFrame) -> DataFrame:
    """Return each day's highest valid readiness score as ``readiness``."""
    return aggregate_daily(sleep, readiness=F.max(SCORE_BOUNDS.keep("readiness_score")))


def steps(activity: DataFrame) -> DataFrame:
    """Return each day's highest valid step total as ``steps``."""
    return aggregate_daily(
        activity, steps=F.max(DAILY_STEPS_BOUNDS.keep("exact_steps"))
    )


def current_activity(activity: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return ``measures`` from each day's latest loaded record, breaking ties by each measure in turn, descending."""
    order = [desc_nulls_last(name) for name in ("loaded_at", *measures)]
    return first_per_key(activity, SUBJECT_DAY_KEY, order).select(
        *SUBJECT_DAY_KEY, *measures
    )


def commit_counts(commits: DataFrame) -> DataFrame:
    """Return ``commit_count`` for each day with commits, including duplicate rows."""
    return aggregate_daily(commits, commit_count=count("*"))


def filter_valid_observations(weather: DataFrame) -> DataFrame:
    """Keep observations with a timestamp and a valid temperature, and lowercase the weather condition."""
    barrier_df = with_pushdown_barrier(weather, "dt", "temp_kelvin")
    return barrier_df.filter(
        isnotnull("dt") & AIR_KELVIN_BOUNDS.contain("temp_kelvin")
    ).select(
        "subject_id",
        to_date("dt").alias("day"),
        "dt",
        "temp_kelvin",
        lower("weather_main").alias("weather_main"),
    )


def get_latest_observations(weather: DataFrame) -> DataFrame:
    """Return each day's latest weather observation, breaking ties by highest temperature."""
    order = [desc("dt"), desc_nulls_last("temp_kelvin"), asc_nulls_last("weather_main")]
    return first_per_key(weather, SUBJECT_DAY_KEY, order)


def complete_sessions(sleep: DataFrame) -> DataFrame:
    """Return sessions whose ``sleep_hours``, ``efficiency`` and ``resting_rate`` are all within valid bounds."""
    barrier_df = with_pushdown_barrier(
        sleep, "total_sleep_duration", "efficiency", resting_rate=col("hr_lowest")
    )
    return (
        barrier_df.filter(NIGHT_SECONDS_BOUNDS.contain("total_sleep_duration"))
        .filter(
            SCORE_BOUNDS.contain("efficiency")
            & RESTING_BPM_BOUNDS.contain("resting_rate")
        )
        .withColumn("sleep_hours", hours(col("total_sleep_duration")))
    )
