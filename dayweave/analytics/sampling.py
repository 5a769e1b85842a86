"""Deterministic stratified sampling, for plots that cannot show every point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from dayweave.functions.measures import SCORE_BOUNDS, Bounds, hours
from dayweave.models.staging import read_staging
from dayweave.operators.rows import with_pushdown_barrier, top_n_per_key
from dayweave.sources.warehouse import Warehouse

_SESSION_HOURS_BOUNDS = Bounds(0, 24)


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, uniformly and without replacement.

    Adds ``draw``, ``stratum_size`` and a ``weight`` that scales the sample to the population. Each row
    gets an exponential arrival time from a hash of its content, and the earliest arrivals are selected.
    Duplicates count as separate rows: each copy arrives after a further exponential delay divided by the
    number of copies remaining. As a result, only the first ``size`` copies of the earliest ``size``
    distinct rows need to be exploded.
    """
    row_counts = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    stratum_sizes = df.groupBy(stratum_col).agg(count("*").alias("stratum_size"))

    def interarrival_time(copy_index: Column) -> Column:
        row_hash = xxhash64(lit(seed), copy_index.cast("bigint"), *df.columns)
        uniform = (shiftrightunsigned(row_hash, 11) + 1) / 2.0**53
        return -log(uniform) / (col("_copies") - copy_index + 1)

    arrival_time = aggregate(
        sequence(lit(1), "_copy"),
        lit(0.0),
        lambda acc, copy_index: acc + interarrival_time(copy_index),
    )
    candidates = top_n_per_key(
        row_counts,
        [stratum_col],
        [interarrival_time(lit(1)), *map(col, df.columns)],
        size,
    )
    sampled_df = (
        candidates.withColumn(
            "_copy", explode(sequence(lit(1), least("_copies", lit(size))))
        )
        .withColumn("_arrival", arrival_time)
        .withColumn(
            "draw",
            row_number().over(
                Window.partitionBy(stratum_col).orderBy("_arrival", *df.columns)
            ),
        )
        .filter(col("draw") <= size)
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sampled_df.join(stratum_sizes, stratum_col).select(
        *df.columns, "draw", "stratum_size", weight.alias("weight")
    )


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` sessions per one-hour sleep duration bin, so rare durations stay visible in a plot."""
    sleep = read_staging(Warehouse(spark, data_dir, out_dir), "sleep")
    sessions = with_pushdown_barrier(
        sleep, "efficiency", sleep_hours=hours(col("total_sleep_duration"))
    )
    points = sessions.filter(
        _SESSION_HOURS_BOUNDS.contain("sleep_hours")
        & SCORE_BOUNDS.contain("efficiency")
    ).select(
        floor("sleep_hours").cast("int").alias("stratum"),
        "subject_id",
        "sleep_hours",
        "efficiency",
    )
    sampled_df = stratified_sample(points, "stratum", size, seed)
    return sampled_df.select(
        "stratum",
        "draw",
        "subject_id",
        "sleep_hours",
        "efficiency",
        "stratum_size",
        "weight",
    )
