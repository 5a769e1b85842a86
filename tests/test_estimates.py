"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, count_if, expr, to_date, when

from dayweave.analytics import fleet, sampling
from dayweave.models.staging import read_staging
from dayweave.quality import monitors
from dayweave.sources.frames import create_local_df
from dayweave.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, settings, fetch_sql_rows


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_quantiles(row, values):
    for quantile, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
        assert estimate in values
        assert fmean(value < estimate for value in values) <= quantile + 0.01
        assert fmean(value <= estimate for value in values) >= quantile - 0.01


def assert_distinct_estimate(estimate, values):
    assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def collect_events(spark, data_dir):
    return (
        Warehouse(spark, str(data_dir))
        .input("heart_events")
        .filter("device_id IS NOT NULL")
        .collect()
    )


def test_bpm_quantiles_are_within_error_bounds(spark, any_data):
    bpm_events = [row for row in collect_events(spark, any_data) if row.bpm is not None]
    bpm_by_device = group_by_key(
        (device, row.bpm) for row in bpm_events for device in (row.device_id, None)
    )
    actual = fleet.approx_bpm_quantiles(spark, str(any_data)).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(device, len(values)) for device, values in bpm_by_device.items()],
    )
    for row in actual:
        assert_quantiles(row, bpm_by_device[row.device_id])


def test_active_device_counts_are_within_error_bounds(spark, any_data):
    devices_by_day = group_by_key(
        (row.event_ts.date(), row.device_id)
        for row in collect_events(spark, any_data)
        if row.event_ts
    )
    actual = fleet.approx_active_devices(spark, str(any_data)).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(day, len(devices)) for day, devices in devices_by_day.items()],
    )
    for row in actual:
        for window_days in (1, 7, 28):
            devices = [
                device
                for lag in range(window_days)
                for device in devices_by_day.get(row.day - timedelta(lag), [])
            ]
            assert_distinct_estimate(row[f"devices_{window_days}d"], devices)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    device = (
        when(row_id % 100 == 0, "heavy")
        .when(row_id % 202 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    timestamp = expr("TIMESTAMP_NTZ '2024-01-03 10:00:00'")
    events = spark.range(300_000).withColumns(
        {"device_id": device, "event_ts": timestamp, "ingested_at": timestamp}
    )

    [heavy_hitter] = fleet.find_heavy_hitter_devices(events).collect()
    assert (heavy_hitter.device_id, heavy_hitter.week_events) == ("heavy", 300_000)
    assert heavy_hitter.event_estimate == pytest.approx(3000, abs=1500)
    distinct_count = events.select("device_id").distinct().count()
    assert fleet.estimate_active_devices(events).first().devices_28d == pytest.approx(
        distinct_count, rel=0.05
    )


def test_heavy_hitter_estimates_are_within_error_bounds(spark, any_data):
    day_device_pairs = [
        (row.ingested_at.date(), row.device_id)
        for row in collect_events(spark, any_data)
    ]
    devices_by_week = group_by_key(
        (day - timedelta(day.weekday()), device) for day, device in day_device_pairs
    )
    heavy_hitters = {
        row[:2]: row
        for row in fleet.approx_heavy_devices(spark, str(any_data)).collect()
    }
    for week, devices in devices_by_week.items():
        for device, count in Counter(devices).items():
            if row := heavy_hitters.pop((week, device), None):
                assert count >= 0.005 * len(devices) and row.week_events == len(devices)
                assert abs(row.event_estimate - count) <= 0.005 * len(devices)
            else:
                assert count < 0.01 * len(devices)
    assert not heavy_hitters


@pytest.mark.parametrize(
    ("measure", "feed", "column"),
    [
        ("efficiency", "sleep", "efficiency"),
        ("steps", "activity", "exact_steps"),
        ("temp", "weather", "temp_kelvin"),
    ],
)
def test_load_profile_is_within_error_bounds(spark, any_data, measure, feed, column):
    rows = (
        read_staging(Warehouse(spark, str(any_data)), feed)
        .select(to_date("loaded_at"), column)
        .collect()
    )
    values_by_date = group_by_key(rows)
    profiles = (
        monitors.approx_load_profile(spark, str(any_data))
        .filter(col("measure") == measure)
        .collect()
    )
    assert sorted(row.load_date for row in profiles) == sorted(values_by_date)
    for row in profiles:
        values = [value for value in values_by_date[row.load_date] if value is not None]
        assert (row.row_count, row.row_count - row.null_count) == (
            len(values_by_date[row.load_date]),
            len(values),
        )
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_distinct_estimate(row.distinct_values, values)
        assert_quantiles(row, values)


def test_load_without_numeric_values_has_null_statistics(inputs):
    inputs.add("raw_activity", {"steps": "n/a"})
    profile = (
        inputs.run(monitors.approx_load_profile).filter("measure = 'steps'").first()
    )
    assert profile[2:] == (1, 1, None, None, 0, None, None, None)


def test_scatter_sample_is_deterministic_and_representative_per_stratum(
    spark, any_data
):
    sessions = [
        row[:3]
        for row in fetch_sql_rows(any_data, "dashboard_sleep_scatter")
        if None not in row[:3]
    ]
    strata = group_by_key(
        (int(row[1]), row)
        for row in sessions
        if 0 <= row[1] <= 24 and 0 <= row[2] <= 100
    )
    sample = sampling.scatter_sample(spark, str(any_data)).collect()
    sample_by_stratum = group_by_key((row.stratum, row) for row in sample)

    assert sample_by_stratum.keys() == strata.keys()
    for stratum, points in strata.items():
        rows, scores = sample_by_stratum[stratum], [point[2] for point in points]
        assert sorted(row.draw for row in rows) == list(
            range(1, min(200, len(points)) + 1)
        )
        assert Counter(row[2:5] for row in rows) <= Counter(points)
        assert {row[5:] for row in rows} == {(len(points), len(points) / len(rows))}
        assert abs(
            fmean(row.efficiency for row in rows) - fmean(scores)
        ) <= 0.4 * pstdev(scores)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(sampling.scatter_sample(spark, str(any_data)), sample)


def test_duplicate_and_distinct_rows_are_sampled_with_equal_probability(spark):
    points = [(stratum, max(n - 29, 0)) for stratum in range(400) for n in range(60)]
    sample = sampling.stratified_sample(
        create_local_df(spark, points, "stratum int, value int"), "stratum", size=10
    )
    duplicate_counts = [
        row[1]
        for row in sample.groupBy("stratum").agg(count_if(col("value") == 0)).collect()
    ]
    # Sampling 10 rows from 30 duplicates and 30 distinct rows is hypergeometric, with mean 5 and stddev 1.46.
    assert fmean(duplicate_counts) == pytest.approx(5, abs=0.25)
    assert pstdev(duplicate_counts) == pytest.approx(1.46, abs=0.2)
