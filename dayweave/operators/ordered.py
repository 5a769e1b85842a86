"""Skew-tolerant window functions.

A standard window sorts each key in a single task. These operators split a hot key into blocks of
consecutive rows, give each block the state it needs from preceding blocks, and evaluate the window
per block. ``order_col`` must be non-null and unique within a key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from dayweave.operators.rows import top_n_per_key, union_all
from dayweave.operators.skew import split_hot_keys_by_range
from dayweave.sources.scratch import materialize


def with_rolling_statistics(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, window_size: int
) -> DataFrame:
    """Add rolling statistics per key over the current row and the ``window_size - 1`` preceding rows.

    ``value_col`` must be a 32-bit integer column. Adds ``window_rows`` and, ignoring nulls,
    ``avg_<value_col>``, ``min_<value_col>`` and ``max_<value_col>``.
    """
    split_df = split_hot_keys_by_range(df, keys, order_col)
    if split_df is None:
        return _compute_sliding_statistics(df, keys, order_col, value_col, window_size)
    # Later blocks need only a block's tail. Copy each tail row to the blocks within the next ``window_size`` tail rows.
    tail_rows = top_n_per_key(
        split_df.filter(isnotnull("block")),
        [*keys, "block"],
        [desc(order_col)],
        window_size,
    )
    target_blocks = collect_set("block").over(
        Window.partitionBy(*keys).orderBy(order_col).rowsBetween(0, window_size - 1)
    )
    overlap_rows = (
        tail_rows.withColumn("_later", array_remove(target_blocks, col("block")))
        .withColumn("block", explode("_later"))
        .select(*split_df.columns, lit(True).alias("_lent"))
    )
    stats_df = _compute_sliding_statistics(
        union_all([split_df, overlap_rows]),
        [*keys, "block"],
        order_col,
        value_col,
        window_size,
    )
    return stats_df.filter(isnull("_lent")).drop("block", "_lent")


def _compute_sliding_statistics(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Compute sliding statistics over sorted Arrow batches, carrying each batch's tail into the next.

    Spark recomputes a sliding frame for every row, at O(``window_size``) each. This uses prefix sums
    instead, and computes minima and maxima by repeatedly doubling the window length.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> list[pa.Array]:
        row_idx = np.arange(len(batch))
        is_key_start = np.zeros(len(batch), bool)
        for name in partition_cols:
            is_key_start[1:] |= (
                np.diff(batch[name].dictionary_encode("encode").indices) != 0
            )
        key_start = np.maximum.accumulate(row_idx * is_key_start)
        window_start = np.maximum(row_idx - window_size + 1, key_start)

        def rolling_sum(terms: np.ndarray) -> np.ndarray:
            prefix_sums = np.concatenate([[0], terms.cumsum(dtype=np.int64)])
            return prefix_sums[1:] - prefix_sums[window_start]

        values = mins = maxs = (
            batch[value_col].cast(pa.float64()).to_numpy(zero_copy_only=False)
        )
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            lag_idx = np.maximum(row_idx - step, key_start)
            mins, maxs, span = (
                np.fmin(mins, mins[lag_idx]),
                np.fmax(maxs, maxs[lag_idx]),
                span + step,
            )
        count = rolling_sum(~np.isnan(values))
        mean = rolling_sum(np.nan_to_num(values)) / np.maximum(count, 1)
        extrema = [
            pa.array(extremum, mask=count == 0).cast(pa.int32())
            for extremum in (mins, maxs)
        ]
        return [
            pa.array(row_idx - window_start + 1),
            pa.array(mean, mask=count == 0),
            *extrema,
        ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_tail = []
        for batch in batches:
            combined = pa.concat_batches([*previous_tail, batch])
            yield pa.record_batch(
                [*combined.columns, *compute_batch_stats(combined)], schema.names
            )[len(combined) - len(batch) :]
            previous_tail = [combined[-window_size:]]

    stats_schema = StructType.fromDDL(
        f"window_rows bigint, avg_{value_col} double, min_{value_col} int, max_{value_col} int"
    )
    schema = StructType([*df.schema, *stats_schema])
    # With no partition columns, the input is below the hot key threshold and fits in one partition.
    repartitioned = (
        df.repartition(*partition_cols) if partition_cols else df.repartition(1)
    )
    return repartitioned.sortWithinPartitions(
        *_optimize_sort_keys(partition_cols), order_col
    ).mapInArrow(process_batches, schema)


def _optimize_sort_keys(keys: Sequence[str]) -> list[Column | str]:
    """Prepend a hash, since Spark sorts fastest on the first key's 8-byte prefix, which strings often share."""
    return [xxhash64(*keys), *keys] if keys else []


def with_preceding_max(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the key's preceding rows (null for the first row)."""

    def preceding_max(partition_cols: Sequence[str], sort_col: str) -> Column:
        window = Window.partitionBy(*_optimize_sort_keys(partition_cols)).orderBy(
            sort_col
        )
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    split_df = split_hot_keys_by_range(df, keys, order_col)
    if split_df is None:
        return df.withColumn(output_col, preceding_max(keys, order_col))
    # Seed each block with the maximum of the preceding blocks. The seed's null ``order_col`` sorts it first.
    block_maxima = (
        split_df.filter(isnotnull("block"))
        .groupBy(*keys, "block")
        .agg(F.max(value_col).alias(value_col))
    )
    seeds = block_maxima.withColumn(value_col, preceding_max(keys, "block"))
    seeded = union_all([split_df, seeds]).withColumn(
        output_col, preceding_max([*keys, "block"], order_col)
    )
    return seeded.filter(col(order_col).isNotNull()).drop("block")


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive 1-based row number across all rows, ordered by ``order_cols``.

    Rows are sorted in parallel, and each range partition is offset by the row count of those before it.
    """
    # The ID stores the partition index in its upper bits and the row index within the partition in its lower 33.
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = sorted_df.withColumn("_range", shiftright("_place", 33))
    partition_stats = indexed_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.max("_place").alias("_last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("_rows").over(Window.orderBy("_range")) - col("_last")).alias("_shift"),
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of row count.
    joined = indexed_df.join(broadcast(offsets), "_range")
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(output_col))
