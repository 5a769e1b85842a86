"""Per-subject time series recurrences that cannot be expressed as window functions.

Spark first aggregates to one value per subject and day, so each series is short regardless of the
subject's row count. NumPy then iterates over time steps, vectorised across all series in an Arrow batch.
The UDFs and their helpers are nested functions so that executors do not need this package installed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from dayweave.models import daily
from dayweave.models.staging import read_staging
from dayweave.sources.warehouse import Warehouse


def clipped_exponential_smoothing(
    values: Column, alpha: float, max_residual: float
) -> Column:
    """Smooth an array, updating the level by ``alpha`` times each residual clipped to +/- ``max_residual``."""

    @arrow_udf("array<double>")
    def smooth(series: pa.Array) -> pa.Array:
        levels = series.flatten().to_numpy().copy()
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], lengths.cumsum()])
        for position in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > position] + position
            levels[idx] = levels[idx - 1] + alpha * np.clip(
                levels[idx] - levels[idx - 1], -max_residual, max_residual
            )
        return pa.ListArray.from_arrays(offsets, levels)

    return smooth(values)


def find_segment_boundaries(values: Column, min_length: int, penalty: float) -> Column:
    """Return the boundaries of an array's optimal piecewise-constant segmentation, including 0 and its length.

    Minimises the squared deviation from the segment means plus ``penalty`` per segment, using the exact
    optimal partitioning algorithm of Jackson et al. (2005). An array too short to split is a single segment.
    """

    def compute_backpointers(batch: np.ndarray) -> np.ndarray:
        """Return the start of the last optimal segment for every prefix in a batch of equal-length series."""
        num_series, length = batch.shape
        prefix_sums = np.pad(
            (batch - batch.mean(axis=1, keepdims=True)).cumsum(axis=1), ((0, 0), (1, 0))
        )
        # The total sum of squares is the same for every segmentation, so it is omitted from the cost.
        cost = np.full((num_series, length + 1), np.inf)
        cost[:, 0] = 0.0
        backpointers = np.zeros((num_series, length + 1), np.int32)
        for end in range(min_length, length + 1):
            num_starts = end - min_length + 1
            candidate_costs = cost[:, :num_starts] - (
                prefix_sums[:, [end]] - prefix_sums[:, :num_starts]
            ) ** 2 / (end - np.arange(num_starts))
            backpointers[:, end] = candidate_costs.argmin(axis=1)
            cost[:, end] = candidate_costs.min(axis=1) + penalty
        return backpointers

    @arrow_udf("array<int>")
    def segment_series(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        boundaries = [[length] for length in lengths.tolist()]
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            batch = series.take(rows).flatten().to_numpy().reshape(len(rows), length)
            for row, backpointers in zip(rows, compute_backpointers(batch)):
                while boundaries[row][0]:
                    boundaries[row].insert(0, int(backpointers[boundaries[row][0]]))
        return pa.array(boundaries, pa.list_(pa.int32()))

    return segment_series(values)


def _collect_time_series(daily_df: DataFrame, value_col: str) -> DataFrame:
    """Return one row per subject with ``days`` and ``values`` arrays sorted by day."""
    nights = daily_df.groupBy("subject_id").agg(
        sort_array(collect_list(struct("day", value_col))).alias("nights")
    )
    return nights.select(
        "subject_id",
        col("nights.day").alias("days"),
        col(f"nights.{value_col}").alias("values"),
    )


def smooth_resting_rates(
    resting_rates: DataFrame, alpha: float = 0.2, max_residual: float = 5.0
) -> DataFrame:
    """Return each resting rate with the subject's smoothed rate as of that day. Missing days are skipped."""
    levels = clipped_exponential_smoothing(col("values"), alpha, max_residual)
    series = _collect_time_series(resting_rates, "resting_rate").withColumn(
        "levels", levels
    )
    exploded_nights = inline(arrays_zip("days", "values", "levels")).alias(
        "day", "resting_rate", "smoothed_rate"
    )
    return series.select("subject_id", exploded_nights)


def find_stable_periods(
    nights: DataFrame, min_nights: int = 7, penalty: float = 6.0
) -> DataFrame:
    """Return one row per segment in the optimal segmentation of each subject's nightly sleep hours."""
    series = _collect_time_series(nights, "sleep_hours").withColumn(
        "edges", find_segment_boundaries(col("values"), min_nights, penalty)
    )

    def summarize_segment(end: Column, index: Column) -> Column:
        start = col("edges")[index]
        total_hours = aggregate(
            F.slice("values", start + 1, end - start), lit(0.0), lambda acc, x: acc + x
        )
        return struct(
            col("days")[start].alias("first_day"),
            col("days")[end - 1].alias("last_day"),
            (end - start).cast("bigint").alias("nights"),
            (total_hours / (end - start)).alias("avg_hours"),
        )

    return series.select(
        "subject_id", inline(transform(array_remove("edges", 0), summarize_segment))
    )


def smoothed_resting_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Smooth each subject's resting heart rate, limiting the influence of single-night outliers."""
    return smooth_resting_rates(
        daily.compute_resting_rates(
            read_staging(Warehouse(spark, data_dir, out_dir), "sleep")
        )
    )


def sleep_change_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect change points by splitting each subject's nights into periods of stable sleep duration."""
    return find_stable_periods(
        daily.nights(read_staging(Warehouse(spark, data_dir, out_dir), "sleep"))
    )
