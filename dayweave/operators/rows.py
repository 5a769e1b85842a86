"""Helpers for selecting, combining and replicating rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

_COPIES_PER_CHUNK = 100_000


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, or the first ``n`` overall if ``keys`` is empty.

    Spark applies the limit within each input partition before shuffling (for ``n`` up to 1,000 by
    default), so a hot key shuffles at most ``n`` rows from each partition.
    """
    if not keys:
        return rows.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_rank", rank).filter(col("_rank") <= n).drop("_rank")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_key(rows, keys, order_by, 1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it no longer collides with an existing column name."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_pushdown_barrier(
    rows: DataFrame, *existing_cols: str, **new_cols: Column
) -> DataFrame:
    """Block predicate pushdown on expensive columns, existing or new, so later filters do not recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so for a generator's output, so the columns go through a single-row generator.
    """
    barrier_cols = [*existing_cols, *new_cols]
    other_cols = [name for name in rows.columns if name not in barrier_cols]
    return rows.withColumns(new_cols).select(
        *other_cols, inline(array(struct(*barrier_cols)))
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, distributing large counts across tasks."""
    chunk_offsets = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_CHUNK))
    chunks = rows.filter(col(count_col) > 0).withColumn(
        "_start", explode(chunk_offsets)
    )
    # Chunks are tiny until exploded, so set the partition count explicitly to prevent AQE from coalescing them.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copy_indices = sequence(
        lit(1), least(col(count_col) - col("_start"), lit(_COPIES_PER_CHUNK))
    )
    exploded = chunks.repartition(num_partitions, *chunks.columns).withColumn(
        "_copy", explode(copy_indices)
    )
    return exploded.drop(count_col, "_start", "_copy")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
