"""Sweep-line aggregation of points over ranges, without a range join.

A range join costs O(ranges * points) per key. These operators instead sort the range endpoints
together with the points and read the running aggregates at each endpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    col,
    collect_list,
    collect_set,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from dayweave.functions.times import time_bucket
from dayweave.operators.rows import union_all
from dayweave.sources.scratch import materialize

_SECOND = timedelta(seconds=1)


class RangeSums:
    """:func:`sum_in_ranges` with a fast path for the common case where a range covers all or none of a key's points.

    Attributes:
        extents: The minimum position, maximum position and column totals for each key that has points.
    """

    def __init__(
        self, points: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
    ) -> None:
        self._points = points
        self._keys = list(keys)
        self._sums = sum_cols
        bounds = [F.min("position").alias("_first"), F.max("position").alias("_last")]
        self.extents = materialize(
            points.groupBy(*keys).agg(
                *bounds, *(F.sum(name).alias(name) for name in sum_cols)
            )
        )

    def within(self, ranges: DataFrame) -> DataFrame:
        """Sum the points in each of the distinct ranges, omitting ranges that do not overlap their key's extent."""
        overlaps = (col("start") <= col("_last")) & (col("end") > col("_first"))
        covers_all = (col("start") <= col("_first")) & (col("end") > col("_last"))
        overlapping_ranges = materialize(
            ranges.join(self.extents, self._keys).filter(overlaps)
        )
        partial_ranges = overlapping_ranges.filter(~covers_all).select(ranges.columns)
        candidate_points = self._points.join(
            materialize(partial_ranges.select(self._keys).distinct()),
            self._keys,
            "semi",
        )
        range_sums = sum_in_ranges(
            candidate_points, partial_ranges, self._keys, self._sums
        )
        return range_sums.unionByName(
            overlapping_ranges.filter(covers_all).select(range_sums.columns)
        )


def sum_in_ranges(
    points: DataFrame, ranges: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """For each distinct range, sum ``sum_cols`` over its key's points where ``start <= position < end``.

    Each key is processed in a single task after pre-aggregating by position. Choose keys and positions
    so that each key has a bounded number of distinct positions, such as the seconds in one day.
    """
    position_keys = [*keys, "position"]
    endpoints = ranges.select(
        "*",
        inline(
            array(
                struct(col("start").alias("position"), lit(-1).alias("_sign")),
                struct(col("end").alias("position"), lit(1).alias("_sign")),
            )
        ),
    )
    position_totals = (
        union_all([points, endpoints.select(*position_keys, "_sign")])
        .groupBy(position_keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.count("_sign").alias("_ends"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = position_totals.withColumns(
        {name: zeroifnull(F.sum(name).over(preceding_window)) for name in sum_cols}
    )
    return (
        endpoints.join(prefix_sums.filter(col("_ends") > 0), position_keys)
        .groupBy(ranges.columns)
        .agg(*(F.sum(col("_sign") * col(name)).alias(name) for name in sum_cols))
    )


def aggregate_within_radius(
    points: DataFrame,
    probes: DataFrame,
    key: str,
    radius: timedelta,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each distinct probe row, aggregate its key's points whose ``time`` is within ``radius`` of its own.

    ``agg_funcs`` maps each value column of ``points`` to an aggregate that can merge partial results,
    such as ``F.sum`` or ``F.max``. Time buckets are as wide as a probe's range, so every range is a
    suffix of one bucket plus a prefix of the next. Unlike subtracting prefix sums, this also works for
    min and max. ``radius`` must be a whole number of seconds.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    bucket = time_bucket("_time", 2 * radius)
    bounds = array(
        struct((col("time") - radius).alias("_time"), lit(True).alias("_opens")),
        struct((col("time") + radius).alias("_time"), lit(False).alias("_opens")),
    )
    endpoints = probes.select("*", inline(bounds)).withColumn("_slot", bucket)
    bucketed_points = points.select(
        key, col("time").alias("_time"), *agg_funcs
    ).withColumn("_slot", bucket)
    segments = _group_between_endpoints(
        bucketed_points, endpoints, key, 2 * radius
    ).agg(F.min("_time").alias("_time"), *agg_exprs)

    bucket_window = Window.partitionBy(key, "_slot")
    suffix_window = bucket_window.orderBy(desc("_time"))
    prefix_window = bucket_window.orderBy("_time")
    partial_aggs = union_all([segments, endpoints]).withColumns(
        {
            name: when(col("_opens"), agg_func(name).over(suffix_window)).otherwise(
                agg_func(name).over(prefix_window)
            )
            for name, agg_func in agg_funcs.items()
        }
    )
    return (
        partial_aggs.filter(isnotnull("_opens")).groupBy(probes.columns).agg(*agg_exprs)
    )


def _group_between_endpoints(
    points: DataFrame, endpoints: DataFrame, key: str, bucket_width: timedelta
) -> GroupedData:
    """Group each time bucket's points into segments delimited by range endpoints.

    Buckets without an endpoint overlap no range and are dropped. Each point is located first among its
    bucket's seconds that contain an endpoint, then among the endpoints within its own second. Points are
    the streamed side of both joins, so task memory depends only on the probes.
    """
    bucket_keys = [key, "_slot"]
    second = time_bucket("_time", _SECOND).alias("_second")
    # Materialize because AQE cannot split a skewed bucket in a join that reuses an aggregation's shuffle.
    endpoints_by_second = materialize(
        endpoints.groupBy(*bucket_keys, second).agg(collect_set("_time").alias("_cuts"))
    )
    seconds_by_bucket = materialize(
        endpoints_by_second.groupBy(bucket_keys).agg(
            sort_array(collect_list("_second")).alias("_seconds")
        )
    )
    # Use shuffle hash joins, since a sort-merge join would sort all the points.
    candidate_points = points.join(
        seconds_by_bucket.hint("shuffle_hash"), bucket_keys
    ).select("*", second)
    indexed_points = candidate_points.withColumn(
        "_gap", _bisect_left(col("_seconds"), col("_second"), bucket_width // _SECOND)
    )
    joined = indexed_points.drop("_seconds").join(
        endpoints_by_second.hint("shuffle_hash"), [*bucket_keys, "_second"], "left"
    )
    num_preceding_endpoints = array_size(
        F.filter("_cuts", lambda endpoint: endpoint < col("_time"))
    ).alias("_passed")
    is_on_endpoint = array_contains("_cuts", col("_time")).alias("_on_cut")
    return joined.groupBy(*bucket_keys, "_gap", num_preceding_endpoints, is_on_endpoint)


def _bisect_left(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than ``value`` by binary search in a sorted array of up to ``max_length`` elements."""
    steps = lit([1 << bit for bit in reversed(range(max_length.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
