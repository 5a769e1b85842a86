"""Exact ranks and percentiles from value counts, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from dayweave.operators.rows import join_null_safe

# Bins per unit on a log scale, giving each bin a relative width of about 0.1%.
_BINS_PER_UNIT = 1024


def with_cumulative_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts per group to a frequency table with ``value`` and ``count`` columns.

    Adds ``below``, the number of smaller observations, and ``total``, the number in the whole group.
    Running counts are computed within narrow value bins, then offset by the totals of preceding bins.
    """
    signed_log = signum("value") * log1p(F.abs("value"))
    binned = value_counts.withColumn("_bin", floor(signed_log * _BINS_PER_UNIT))

    def preceding_count(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("count").over(window) - col("count")

    bin_counts = binned.groupBy(*keys, "_bin").agg(F.sum("count").alias("count"))
    bin_offsets = bin_counts.select(
        *keys,
        "_bin",
        preceding_count(keys, "_bin").alias("_bin_start"),
        F.sum("count").over(Window.partitionBy(*keys)).alias("total"),
    )
    within_bin_counts = binned.withColumn(
        "below", preceding_count([*keys, "_bin"], "value")
    )
    return (
        join_null_safe(within_bin_counts, bin_offsets, [*keys, "_bin"])
        .withColumn("below", col("below") + col("_bin_start"))
        .drop("_bin", "_bin_start")
    )


def mean_rank() -> Column:
    """Return the 1-based rank, averaged for ties, from the output of :func:`with_cumulative_counts`."""
    return col("below") + (col("count") + 1) / 2


def percentile(share: float) -> Column:
    """Aggregate the output of :func:`with_cumulative_counts` to an exact, linearly interpolated percentile."""
    position = share * (col("total") - 1)
    lower = F.max(when(col("below") <= floor(position), col("value")))
    upper = F.max(when(col("below") <= ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))
