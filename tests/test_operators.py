"""Check the skew-safe operators against brute-force reference results."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dayweave.functions.times import timestamp_ntz_literal
from dayweave.operators.components import connected_components
from dayweave.operators.ordered import (
    with_global_row_number,
    with_preceding_max,
    with_rolling_statistics,
)
from dayweave.operators.ranks import mean_rank, percentile, with_cumulative_counts
from dayweave.operators.rows import repeat_rows
from dayweave.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    hot_keys,
    left_join_salted,
    split_hot_keys_by_range,
)
from dayweave.operators.sweeps import RangeSums, aggregate_within_radius, sum_in_ranges
from dayweave.sources.frames import create_local_df
from tests.support import assert_rows_equal, at, settings

hot_key_limits = pytest.mark.parametrize(
    "limit", ["3", "40", "100000"], ids=["tiny blocks", "blocks", "unsplit"]
)


def make_skewed_rows() -> list[tuple]:
    """Return (key, order, value) rows with a hot key, a null key, rare keys and large gaps in the order column."""
    rng = random.Random(7)
    orders = np.cumsum([rng.choice([1, 1, 1, 2, 10**15]) for _ in range(400)]).tolist()
    keys = ["hot"] * 6 + [None, None, "warm"]
    return [
        (
            rng.choice([*keys, f"rare {order % 11}"]),
            order,
            rng.choice([None, *range(-3, 60)]),
        )
        for order in orders
    ]


def get_preceding_values(rows, current_row, per_key):
    return [
        value
        for key, order, value in rows
        if order < current_row[1] and (key == current_row[0] or not per_key)
    ]


@hot_key_limits
@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "whole table"])
def test_rolling_statistics(spark, limit, keys):
    rows = make_skewed_rows()
    window_size = 7
    expected = []
    for row in rows:
        window = [*get_preceding_values(rows, row, keys), row[2]][-window_size:]
        values = [value for value in window if value is not None]
        mean = sum(values) / len(values) if values else None
        expected.append(
            (
                *row,
                len(window),
                mean,
                min(values, default=None),
                max(values, default=None),
            )
        )
    with settings(spark, {HOT_KEY_ROWS_SETTING: limit}):
        df = create_local_df(spark, rows, "key string, place bigint, value int")
        assert_rows_equal(
            with_rolling_statistics(df, keys, "place", "value", window_size), expected
        )


@hot_key_limits
@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "whole table"])
def test_preceding_max(spark, limit, keys):
    rows = [
        (key, order, value and value + index)
        for index, (key, order, value) in enumerate(make_skewed_rows())
    ]
    expected = [
        (
            *row,
            max(
                (
                    value
                    for value in get_preceding_values(rows, row, keys)
                    if value is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: limit}):
        df = create_local_df(spark, rows, "key string, place bigint, value int")
        assert_rows_equal(
            with_preceding_max(df, keys, "place", "value", "highest"), expected
        )


def test_global_row_numbers_are_contiguous_across_range_partitions(spark):
    df = create_local_df(
        spark, make_skewed_rows(), "key string, place bigint, value int"
    ).repartition(5)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = with_global_row_number(df, ["place"], "number")
    assert_rows_equal(
        actual_df,
        [(*row, row_number) for row_number, row in enumerate(make_skewed_rows(), 1)],
    )


def test_range_split_balances_hot_keys_despite_gaps_and_skips_other_keys(spark):
    df = create_local_df(
        spark, make_skewed_rows(), "key string, place bigint, value int"
    )
    with settings(spark, {HOT_KEY_ROWS_SETTING: "60"}):
        assert {row.key for row in hot_keys(df, ["key"]).collect()} == {"hot", None}
        block_sizes = Counter(
            (row.key, row.block)
            for row in split_hot_keys_by_range(df, ["key"], "place").collect()
        )
    assert max(block_sizes.values()) <= 60
    assert len({block for key, block in block_sizes if key == "warm"}) == 1


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("crowded", ["left", "right"])
def test_salted_join_matches_unsalted_join(spark, crowded):
    skewed_rows = [(key, value) for key, _, value in make_skewed_rows()] + [
        ("copies", 1)
    ] * 30
    skewed_df = create_local_df(spark, skewed_rows, "key string, value int")
    lookup_rows = [
        ("hot", "a"),
        ("hot", "b"),
        ("copies", "c"),
        (None, "d"),
        ("lonely", "e"),
        ("rare 1", "f"),
    ]
    lookup_df = create_local_df(spark, lookup_rows, "key string, label string")
    left, right = (
        (skewed_df, lookup_df) if crowded == "left" else (lookup_df, skewed_df)
    )
    assert_rows_equal(
        left_join_salted(left, right, ["key"], crowded),
        left.join(right, "key", "left").collect(),
    )


def test_rows_are_repeated_across_chunks(spark):
    counts_df = create_local_df(
        spark,
        [("none", 0), ("null", None), ("one", 1), ("many", 200_001)],
        "name string, n bigint",
    )
    assert_rows_equal(
        repeat_rows(counts_df, "n").groupBy("name").count(),
        [("one", 1), ("many", 200_001)],
    )


def test_ranks_and_percentiles_from_counts(spark):
    rng = random.Random(2)
    values = [
        rng.choice([0.0, -5.0, 1e-9, 7.0, 7.0001, 1e12, rng.uniform(-9, 9)])
        for _ in range(300)
    ]
    counts_df = create_local_df(
        spark,
        [(None, *pair) for pair in Counter(values).items()],
        "k int, value double, count long",
    )
    cumulative_df = with_cumulative_counts(counts_df, ["k"])
    expected_ranks = [
        (v, sum(other < v for other in values) + (values.count(v) + 1) / 2)
        for v in set(values)
    ]
    assert_rows_equal(cumulative_df.select("value", mean_rank()), expected_ranks)
    quantiles = [0.0, 0.1, 0.333, 0.5, 1.0]
    assert_rows_equal(
        cumulative_df.agg(*map(percentile, quantiles)),
        [np.quantile(values, quantiles).tolist()],
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(50, 70)),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 1),
        (8, 8),
    ]
    expected = [(node, 100) for node in range(101, 400)] + [
        (node, 50) for node in [*range(51, 70), 99]
    ]
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a int, b int")),
        [*expected, (2, 1), (3, 1)],
    )


def test_sums_in_overlapping_and_empty_ranges(spark):
    rng = random.Random(4)
    points = [
        (rng.choice("ab"), rng.randrange(30), rng.randrange(9)) for _ in range(200)
    ]
    ranges = sorted(
        {
            (rng.choice("abc"), start, start + rng.randrange(12))
            for start in range(-5, 35)
        }
    )
    expected = [
        (k, a, b, sum(n for key, pos, n in points if key == k and a <= pos < b))
        for k, a, b in ranges
    ]
    actual_df = sum_in_ranges(
        create_local_df(spark, points, "key string, position bigint, n int"),
        create_local_df(spark, ranges, "key string, start bigint, end bigint"),
        ["key"],
        ["n"],
    )
    assert_rows_equal(actual_df, expected)


def test_range_sums_with_full_partial_and_no_overlap(spark):
    points = [
        (key, pos, pos + 1)
        for key, positions in {"a": [3, 3, 5, 9], "b": [4]}.items()
        for pos in positions
    ]
    ranges = [
        (key, start, end)
        for key in "abc"
        for start in range(11)
        for end in range(start, 12)
    ]
    expected = [
        (k, a, b, sum(n for key, pos, n in points if key == k and a <= pos < b))
        for k, a, b in ranges
    ]
    range_sums = RangeSums(
        create_local_df(spark, points, "key string, position bigint, n int"),
        ["key"],
        ["n"],
    )
    actual_df = range_sums.within(
        create_local_df(spark, ranges, "key string, start bigint, end bigint")
    )
    assert_rows_equal(actual_df.filter("n > 0"), [row for row in expected if row[3]])


def test_aggregate_within_radius_has_inclusive_bounds(spark):
    rng = random.Random(6)
    radius = timedelta(minutes=15)

    def random_timestamp():
        return at("1970-01-01") + timedelta(
            minutes=5 * rng.randrange(-30, 30), microseconds=rng.randint(-1, 1)
        )

    points = [
        (rng.choice("ab"), random_timestamp(), 1, rng.randrange(200)) for _ in range(80)
    ]
    probes = sorted({(rng.choice("abc"), random_timestamp()) for _ in range(80)})
    expected = []
    for key, probe_ts in probes:
        peaks = [
            peak
            for point_key, ts, _, peak in points
            if point_key == key and abs(ts - probe_ts) <= radius
        ]
        expected.append((key, probe_ts, len(peaks) or None, max(peaks, default=None)))
    actual_df = aggregate_within_radius(
        create_local_df(
            spark, points, "key string, time timestamp_ntz, n int, peak int"
        ),
        create_local_df(spark, probes, "key string, time timestamp_ntz"),
        "key",
        radius,
        {"n": F.sum, "peak": F.max},
    )
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("seconds", [1, 4, 900])
def test_aggregate_within_radius_with_bounds_in_every_second_of_a_bucket(
    spark, seconds
):
    rng = random.Random(8)
    radius = timedelta(seconds=seconds)

    def jittered_timestamp(second):
        return at("1970-01-01") + timedelta(
            seconds=second, milliseconds=250 * rng.randrange(4)
        )

    offsets = range(-3 * seconds, 3 * seconds)
    points = [
        (key, jittered_timestamp(rng.choice(offsets)), 1, rng.randrange(10**6))
        for key in ["busy", "calm"] * 300
    ]
    probes = {
        ("busy", jittered_timestamp(second))
        for second in range(-seconds, seconds)
        for _ in range(2)
    }
    probes |= {("calm", jittered_timestamp(rng.choice(offsets))) for _ in range(4)}
    expected = []
    for key, probe_ts in probes:
        peaks = [
            peak
            for point_key, ts, _, peak in points
            if point_key == key and abs(ts - probe_ts) <= radius
        ]
        expected.append((key, probe_ts, len(peaks) or None, max(peaks, default=None)))
    actual_df = aggregate_within_radius(
        create_local_df(
            spark, points, "key string, time timestamp_ntz, n int, peak int"
        ),
        create_local_df(spark, sorted(probes), "key string, time timestamp_ntz"),
        "key",
        radius,
        {"n": F.sum, "peak": F.max},
    )
    assert_rows_equal(actual_df, expected)


def get_plan_memory_bytes(node) -> int:
    """Return the total memory used by the sorts, aggregates and hash joins of an executed plan."""
    metrics = node.metrics()
    children = node.children()
    node_bytes = sum(
        metrics.apply(name).value()
        for name in ("peakMemory", "buildDataSize")
        if metrics.contains(name)
    )
    return node_bytes + sum(
        get_plan_memory_bytes(children.apply(index)) for index in range(children.size())
    )


def test_aggregate_within_radius_memory_does_not_grow_with_point_count(spark):
    num_keys = 500
    radius = timedelta(minutes=15)
    noon = timestamp_ntz_literal(at("2024-01-01 12:00"))
    probes_df = spark.range(num_keys).select(col("id").alias("key"), noon.alias("time"))

    def measure_memory(points_per_key):
        timestamp = (
            noon - radius + expr(f"id div {num_keys}") * lit(timedelta(seconds=1))
        )
        ids_df = spark.range(0, num_keys * points_per_key, numPartitions=1)
        points_df = ids_df.select(
            (col("id") % num_keys).alias("key"),
            timestamp.alias("time"),
            lit(1).alias("n"),
        )
        actual_df = aggregate_within_radius(
            points_df, probes_df, "key", radius, {"n": F.sum}
        )
        assert [row.n for row in actual_df.collect()] == [points_per_key] * num_keys
        return get_plan_memory_bytes(actual_df._jdf.queryExecution().executedPlan())

    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"},
    ):
        assert 0 < measure_memory(1800) <= 1.05 * measure_memory(18)
