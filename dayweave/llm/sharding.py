"""Partition a corpus into size-balanced shards, keeping each group in a single shard.

Groups are ordered by the hash of their value. A binary search finds the minimum capacity at which a greedy
pass fits them into the shards, which minimizes the maximum shard size over all contiguous partitions.

The search runs on a histogram: consecutive groups are aggregated into buckets, and a bucket is treated as
splittable at any offset until a cut falls inside it and it is expanded into its groups. Once all cuts lie on
group boundaries they are optimal, because the relaxed problem gives a lower bound. The histogram size grows
with the square root of the number of groups.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from dayweave.llm.arrays import sizes_to_offsets
from dayweave.operators.rows import unique_column_name
from dayweave.sources.scratch import materialize

# Salt buckets (lanes) per shard for row numbering, so that no shard or group is forced into a single task.
_LANES = 1024
_MIN_GROUPS_PER_CELL = 256


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard) to every row.

    ``size`` defaults to the text's UTF-8 byte length and has a minimum of 1. Rows with the same ``group``,
    which defaults to the text, share a shard; null and the empty string are separate groups. Among the
    partitions that minimize the maximum shard size, cuts are spaced evenly, and shards are empty only if there
    are too few groups. Duplicate rows each get a slot. Empty input returns no rows. Rows are shuffled once.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = greatest(
        (octet_length("text") if size is None else size).cast("long"), lit(1)
    )
    key = xxhash64(col("text") if group is None else group)
    salt = pmod(xxhash64("doc_id", key), lit(_LANES))
    key_col, salt_col, offset_col = (
        unique_column_name(docs, name) for name in ("group_key", "lane", "first_slot")
    )
    salted_df = docs.withColumns({"size": size, key_col: key, salt_col: salt})
    sizes_df = materialize(salted_df.select("size", key_col, salt_col))
    group_sizes = materialize(
        sizes_df.groupBy(col(key_col).alias("key")).agg(F.sum("size").alias("size"))
    )
    shard = _lookup_shard(col(key_col), _find_shard_boundaries(group_sizes, num_shards))

    partition_cols = ["shard", salt_col]
    salt_counts = sizes_df.withColumn("shard", shard).groupBy(*partition_cols).count()
    slot_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy(salt_col)
    ) - col("count")
    sharded_df = salted_df.withColumn("shard", shard).join(
        salt_counts.select(*partition_cols, slot_offset.alias(offset_col)),
        partition_cols,
        "left",
    )
    row_index = (
        row_number().over(
            Window.partitionBy(*partition_cols).orderBy("doc_id", key_col)
        )
        - 1
    )
    return sharded_df.withColumn("slot", col(offset_col) + row_index).drop(
        key_col, salt_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the result of :func:`assign_shards` as Parquet to ``<path>/shard=N``, and return a manifest.

    A shard may be too large for one task, so it is split into files that each hold a sorted, contiguous slot
    range. The manifest is read back from the output and has one row per ``file``: its ``shard``, ``first_slot``,
    ``n_rows`` and total ``size``. Empty shards have no directory. The write fails if ``path`` already exists.
    """
    sort_cols = ["shard", "slot"]
    sharded_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)
    written_df = sharded_df.sparkSession.read.schema(
        sharded_df.select(*sort_cols, "size").schema
    ).parquet(path)
    return written_df.groupBy(col("_metadata.file_path").alias("file"), "shard").agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("n_rows"),
        F.sum("size").alias("size"),
    )


def _lookup_shard(key: Column, upper_bounds: list[int], first_shard: int = 0) -> Column:
    """Map a key to its shard with a balanced decision tree over the upper bounds of all but the last shard."""
    if not upper_bounds:
        return lit(first_shard)
    middle = len(upper_bounds) // 2
    lower = _lookup_shard(key, upper_bounds[:middle], first_shard)
    upper = _lookup_shard(key, upper_bounds[middle + 1 :], first_shard + middle + 1)
    return when(key <= upper_bounds[middle], lower).otherwise(upper)


def _find_shard_boundaries(group_sizes: DataFrame, num_shards: int) -> list[int]:
    """Return the key of the last group before each cut."""
    num_groups = group_sizes.count()
    if not num_groups:
        return []
    target_buckets = num_groups // max(
        _MIN_GROUPS_PER_CELL, math.isqrt(num_groups // num_shards)
    )
    bucket_shift = 64 - max(target_buckets.bit_length(), 1)
    bucket = shiftright("key", bucket_shift)
    expanded_buckets = set()
    while True:
        bucket_stats = group_sizes.groupBy(
            bucket,
            when(bucket.isin(list(expanded_buckets)), col("key")).alias("member"),
        ).agg(
            F.max("key").alias("last"),
            F.sum("size").alias("sum"),
            F.max("size").alias("largest"),
            count("*"),
        )
        *_, keys, sums, max_sizes, counts = (
            column.to_numpy()
            for column in bucket_stats.toArrow().sort_by("last").columns
        )
        histogram = SizeHistogram(
            sizes_to_offsets(sums), sizes_to_offsets(counts), max_sizes
        )
        cuts = np.array(histogram.cuts(num_shards), np.int64)
        bucket_indices = np.searchsorted(histogram.borders, cuts) - 1
        # Balancing reserves a shard for each oversized group, so buckets containing one must be expanded too.
        has_oversized_group = (max_sizes * num_shards > histogram.total) & (
            max_sizes < sums
        )
        unresolved_keys = [
            *keys[bucket_indices[histogram.borders[bucket_indices + 1] != cuts]],
            *keys[has_oversized_group],
        ]
        if not unresolved_keys:
            return keys[bucket_indices].tolist()
        expanded_buckets.update(int(key) >> bucket_shift for key in unresolved_keys)


class SizeHistogram(NamedTuple):
    """Cumulative sizes, cumulative group counts and maximum group sizes of ordered buckets.

    Each bucket is either a single group or a splittable range of groups.
    """

    borders: np.ndarray
    groups: np.ndarray
    largest: np.ndarray

    @property
    def total(self) -> int:
        return int(self.borders[-1])

    def capacity(self, num_shards: int) -> int:
        """Return the minimum shard capacity at which a greedy pass fits all groups."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(num_shards):
                offset = self._around(offset + capacity)[0]
            return offset == self.total

        return bisect_left(
            range(self.total), True, lo=int(self.largest.max()), key=is_feasible
        )

    def cuts(self, num_shards: int) -> list[int]:
        """Return the end offsets of all but the last shard, spaced as evenly as the minimum capacity allows."""
        capacity = self.capacity(num_shards)
        earliest_cuts = [self.total]
        for _ in range(num_shards - 1):
            earliest_cuts.append(self._around(earliest_cuts[-1] - capacity)[1])
        oversized = np.flatnonzero(self.largest * num_shards > self.total)
        cuts = [0]
        for remaining_shards in range(num_shards, 1, -1):
            start = cuts[-1]
            remaining_oversized = oversized[self.borders[oversized] >= start]
            target_size = (
                self.total - start - int(self.largest[remaining_oversized].sum())
            ) // max(remaining_shards - len(remaining_oversized), 1)
            nearest_cut = min(
                self._around(start + target_size),
                key=lambda cut: abs(cut - start - target_size),
            )
            nearest_cut = min(nearest_cut, self._leaving(remaining_shards - 1))
            min_cut = max(
                earliest_cuts[remaining_shards - 1], self._around(start + 1)[1]
            )
            cuts.append(
                min(max(nearest_cut, min_cut), self._around(start + capacity)[0])
            )
        return cuts[1:]

    def _leaving(self, num_groups: int) -> int:
        """Return the largest offset that can still be followed by ``num_groups`` groups."""
        groups_before = max(int(self.groups[-1]) - num_groups, 0)
        boundary_index = np.searchsorted(self.groups, groups_before)
        return int(
            self.borders[boundary_index] - (self.groups[boundary_index] - groups_before)
        )

    def _around(self, offset: int) -> tuple[int, int]:
        """Return the nearest valid cuts at or before, and at or after, ``offset``."""
        offset = min(max(offset, 0), self.total)
        bucket_index = np.searchsorted(self.borders, offset, "right") - 1
        start = int(self.borders[bucket_index])
        if (
            start == offset
            or self.largest[bucket_index] < self.borders[bucket_index + 1] - start
        ):
            return offset, offset
        return start, int(self.borders[bucket_index + 1])
