"""Tests that models match brute-force references, beat baselines on holdout data and handle degenerate inputs."""

from datetime import date, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest

from dayweave import defaults, plain_sql
from dayweave.analytics.sleep import weekly_sleep_trend
from dayweave.learning import (
    clusters,
    commit_rate,
    outliers,
    poor_sleep,
    readiness,
    rhythm,
    robust_lines,
    steps,
)
from dayweave.sources.frames import create_local_df
from dayweave.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, at, connect_duckdb

# Two-sided Student's t critical values at the 5% significance level, for 1 to 11 degrees of freedom.
CRITICAL_T = [
    12.7062,
    4.3027,
    3.1824,
    2.7764,
    2.5706,
    2.4469,
    2.3646,
    2.3060,
    2.2622,
    2.2281,
    2.2010,
]
SLEEP_MEASURES = ["hours", "efficiency", "lowest_heart_rate"]


def table(data_dir, name) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(plain_sql.statement(name)).df(date_as_object=True)


def make_sleep_record(
    day_offset, sleep_seconds=25200, efficiency=85, heart_rate=55, **overrides
):
    measures = {
        "total_sleep_duration": sleep_seconds,
        "efficiency": efficiency,
        "lowest_heart_rate": heart_rate,
    }
    day = date(2024, 2, 1) + timedelta(day_offset)
    return {
        "day": str(day),
        **{name: str(value) for name, value in measures.items()},
        **overrides,
    }


def fit_least_squares(features, target):
    design = np.column_stack([np.ones(len(target)), features])
    return np.linalg.lstsq(design, target, rcond=None)[0]


def test_perfect_linear_trend_with_missing_week_has_null_test_statistic(inputs):
    inputs.add(
        "raw_sleep",
        make_sleep_record(0, 20000),
        make_sleep_record(7, 20360),
        make_sleep_record(21, 21080),
        make_sleep_record(0, subject_id=2),
    )
    assert_rows_equal(inputs.run(weekly_sleep_trend), [(1, 3, 0.1, None, None)])


def assert_minimizes_huber_loss(row, x, y):
    """Assert that the fit minimizes the Huber loss. The loss is convex, so a zero gradient is sufficient."""
    residuals = y - row.intercept - row.slope * x
    clipped = residuals.clip(-5, 5)
    assert row.points == len(x)
    losses = np.where(abs(residuals) <= 5, residuals**2 / 2, 5 * (abs(residuals) - 2.5))
    assert row.mean_loss == pytest.approx(losses.mean())
    assert [clipped.mean(), (clipped * x).mean() / x.std()] == pytest.approx(
        [0, 0], abs=1e-7
    )


def test_robust_sleep_fit_minimizes_huber_loss(spark, any_data):
    scatter_pdf = table(any_data, "dashboard_sleep_scatter")
    fits = robust_lines.robust_sleep_fit(spark, str(any_data)).collect()
    assert len(fits) == 2
    for row in fits:
        assert_minimizes_huber_loss(
            row, *scatter_pdf[["sleep_hours", row.metric]].dropna().to_numpy().T
        )


def test_huber_regression_handles_outliers_and_degenerate_inputs(spark):
    rng = np.random.default_rng(1)
    datasets = {
        "two points": (np.array([1.0, 2.0]), np.array([0.0, 9000.0])),
        "all far apart": (rng.uniform(0, 10, 41), rng.uniform(-1e4, 1e4, 41)),
        "one huge x": (np.append(rng.uniform(5, 9, 50), 1e6), rng.normal(80, 4, 51)),
        "one huge y": (rng.uniform(5, 9, 51), np.append(rng.normal(80, 4, 50), 3e9)),
        "one x": (np.array([3.0, 3.0]), np.array([1.0, 2.0])),
    }
    points = [
        (name, *point) for name, dataset in datasets.items() for point in zip(*dataset)
    ]
    for row in robust_lines.fit_huber_lines(
        create_local_df(spark, points, "metric string, x double, y double"), 5.0
    ).collect():
        if row.metric == "one x":
            assert row[1:] == (2, None, None, None)
        else:
            assert_minimizes_huber_loss(row, *datasets[row.metric])


def min_segmentation_cost(hours) -> float:
    @cache
    def cost_from(start):
        ends = [*range(start + 7, len(hours) - 6), len(hours)]
        return min(
            np.var(hours[start:end]) * (end - start)
            + 6
            + (end < len(hours) and cost_from(end))
            for end in ends
        )

    return cost_from(0)


def min_clustering_cost(points) -> float:
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(200):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_clustering_converges_to_near_optimal_solution(spark, any_data, tmp_path):
    result_pdf = (
        clusters.sleep_profile_clusters(spark, str(any_data), str(tmp_path))
        .orderBy("subject_id")
        .toPandas()
    )
    means = (
        table(any_data, "complete_sessions")
        .groupby("subject_id")[SLEEP_MEASURES]
        .mean()
    )
    assert result_pdf[clusters.MEASURES].to_numpy() == pytest.approx(means.to_numpy())

    points = ((means - means.mean()) / means.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[result_pdf.cluster == label].mean(axis=0) for label in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    assert (result_pdf.distance**2).sum() <= 1.2 * min_clustering_cost(points)
    stored_df = (
        Warehouse(spark, str(any_data), str(tmp_path))
        .table("models.sleeper_centres")
        .read()
        .orderBy("cluster")
    )
    assert np.array([row.centre for row in stored_df.collect()]) == pytest.approx(
        centroids
    )


@pytest.mark.parametrize(
    ("efficiencies", "groups"),
    [([80] * 3, 1), ([70, 80, 80], 2), ([0, 0.1, 0.2] + [99] * 60, 4)],
)
def test_cluster_count_is_reduced_only_with_too_few_distinct_profiles(
    inputs, efficiencies, groups
):
    inputs.add(
        "raw_sleep",
        *(
            make_sleep_record(0, efficiency=value, subject_id=n)
            for n, value in enumerate(efficiencies)
        ),
    )
    result_pdf = inputs.run(clusters.sleep_profile_clusters).toPandas()
    assert result_pdf.cluster.nunique() == groups and result_pdf.distance.max() < 1e-9


def test_readiness_regression_matches_least_squares(spark, any_data, tmp_path):
    sessions = table(any_data, "complete_sessions").dropna(subset="day")
    is_holdout = sessions.day >= defaults.HOLDOUT_START_DAY
    training = sessions[~is_holdout].dropna(subset="readiness_score")
    holdout = sessions[is_holdout]
    coefs = fit_least_squares(training[SLEEP_MEASURES], training.readiness_score)
    predicted = coefs[0] + holdout[SLEEP_MEASURES] @ coefs[1:]

    result_df = readiness.readiness_regression(spark, str(any_data), str(tmp_path))

    assert_rows_equal(
        result_df.drop("readiness_score"),
        zip(holdout.subject_id, holdout.id, holdout.day, predicted),
    )
    warehouse = Warehouse(spark, str(any_data), str(tmp_path))
    assert_rows_equal(
        warehouse.table("models.readiness").read(),
        zip(["intercept", *readiness.FEATURES], coefs.tolist()),
    )
    mae = warehouse.table("evaluation.readiness").read().first().mae
    assert mae == pytest.approx((predicted - holdout.readiness_score).abs().mean())


def test_readiness_predictions_are_null_for_collinear_features(inputs):
    nights = [
        make_sleep_record(
            n, 20000 + n * n, 60 + n, 40 + 2 * n, readiness={"score": str(n)}
        )
        for n in range(22)
    ]
    inputs.add("raw_sleep", *nights)
    assert_rows_equal(
        inputs.run(readiness.readiness_regression).select("predicted"),
        [(None,), (None,)],
    )


def test_poor_sleep_classifier_beats_base_rate(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    result_pdf = poor_sleep.poor_sleep_classifier(
        spark, str(data_dir), str(tmp_path)
    ).toPandas()
    valid_sessions = table(data_dir, "typed_sleep").query("0 <= efficiency <= 100")
    labels = (
        (valid_sessions.groupby(["subject_id", "day"]).efficiency.max() < 80)
        .rename("poor")
        .reset_index()
    )
    is_holdout = labels.day >= defaults.HOLDOUT_START_DAY

    assert_rows_equal(
        result_pdf.iloc[:, :3].itertuples(index=False),
        labels[is_holdout].itertuples(index=False),
    )
    brier, baseline = (
        ((result_pdf.poor - p) ** 2).mean()
        for p in (result_pdf.probability, labels.poor[~is_holdout].mean())
    )
    assert brier <= 0.8 * baseline
    metrics_df = (
        Warehouse(spark, str(data_dir), str(tmp_path))
        .table("evaluation.poor_sleep")
        .read()
    )
    assert_rows_equal(metrics_df, [(len(result_pdf), float(brier), float(baseline))])


def test_poor_sleep_classifier_has_no_same_day_leakage(odd_inputs):
    def collect_predictions():
        predictions_df = odd_inputs.run(poor_sleep.poor_sleep_classifier).where(
            "day <= '2024-03-01'"
        )
        return predictions_df.drop("poor").collect()

    odd_inputs.add("raw_sleep", make_sleep_record(29, efficiency=10, subject_id=7))
    before = collect_predictions()
    odd_inputs.add(
        "raw_sleep",
        make_sleep_record(29, efficiency=99, subject_id=7),
        make_sleep_record(30, subject_id=7),
    )
    odd_inputs.add(
        "raw_activity", {"subject_id": 7, "day": "2024-03-01", "steps": "50000"}
    )
    odd_inputs.add(
        "raw_commits", {"subject_id": 7, "pushed_at": "2024-03-01T00:30:00Z"}
    )
    assert all(0 <= row.probability <= 1 for row in before)
    assert_rows_equal(collect_predictions(), before)


@pytest.mark.parametrize(("training", "chance"), [([], 0.5), ([90, 95], 0), ([50], 1)])
def test_poor_sleep_classifier_handles_empty_or_single_class_training_set(
    inputs, training, chance
):
    inputs.add(
        "raw_sleep",
        make_sleep_record(25),
        *(make_sleep_record(n, efficiency=value) for n, value in enumerate(training)),
    )
    assert inputs.run(
        poor_sleep.poor_sleep_classifier
    ).first().probability == pytest.approx(chance)


def test_steps_forecast_beats_last_value_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_pdf = steps.steps_forecast(spark, str(data_dir)).toPandas()
    daily_steps = table(data_dir, "daily_steps").sort_values("day")
    history = (
        daily_steps[daily_steps.day < defaults.FORECAST_START_DAY]
        .groupby("subject_id")
        .steps
    )

    last_steps = history.last()[history.count() >= 14]
    assert result_pdf.groupby("subject_id").last_steps.agg(list).to_dict() == {
        key: [n] * 7 for key, n in last_steps.items()
    }
    joined = result_pdf.merge(daily_steps)
    assert (
        len(joined) == result_pdf.actual_steps.count()
        and (joined.actual_steps == joined.steps).all()
    )
    assert (joined.forecast - joined.steps).abs().mean() <= 0.95 * (
        joined.last_steps - joined.steps
    ).abs().mean()


def test_steps_forecast_requires_fourteen_days_and_ignores_holdout_week(inputs):
    def make_activity(subject_id, days, step_count):
        return [
            {"subject_id": subject_id, "day": f"2024-02-{day:02}", "steps": step_count}
            for day in days
        ]

    inputs.add(
        "raw_activity",
        *make_activity(1, range(1, 15), "4900"),
        *make_activity(1, [20], "n/a"),
        *make_activity(1, [28], "90000"),
    )
    inputs.add(
        "raw_activity",
        *make_activity(2, [1, *range(1, 14)], "100"),
        *make_activity(2, [15], "-1"),
    )
    assert_rows_equal(
        inputs.run(steps.steps_forecast).select("subject_id", "forecast"),
        [(1, 4900.0)] * 7,
    )
    assert_rows_equal(inputs.stored("evaluation.steps"), [(1, 85100.0, 85100.0)])


def test_commit_rate_model_matches_poisson_fit_with_subject_dummies(spark, any_data):
    sleep = table(any_data, "typed_sleep").query(
        "3600 <= total_sleep_duration <= 86400 and 0 <= efficiency <= 100"
    )
    daily = sleep.groupby(["subject_id", "day"], as_index=False)[
        ["total_sleep_duration", "efficiency"]
    ].max()
    daily = daily.merge(table(any_data, "commit_counts"), how="left").fillna(
        {"commits": 0}
    )
    daily = daily[daily.groupby("subject_id").commits.transform("sum") > 0]
    features = [
        daily.total_sleep_duration / 3600,
        daily.efficiency,
        [day.weekday() >= 5 for day in daily.day],
    ]
    design = np.column_stack([*features, pd.get_dummies(daily.subject_id)]).astype(
        float
    )
    coefs = np.concatenate(
        [np.zeros(3), np.log(daily.groupby("subject_id").commits.mean())]
    )
    for _ in range(30):
        rates = np.exp(design @ coefs)
        coefs += np.linalg.solve(
            design.T * rates @ design, design.T @ (daily.commits - rates)
        )

    expected = zip(
        commit_rate.FEATURES, coefs.tolist(), np.exp(coefs).tolist(), [len(daily)] * 3
    )
    assert_rows_equal(
        commit_rate.commit_rate_model(spark, str(any_data)), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("flaw", ["never codes on weekends", "constant efficiency"])
def test_commit_rate_coefficients_are_null_without_unique_finite_solution(inputs, flaw):
    nights = [
        make_sleep_record(
            n, 20000 + n * n, 80 if flaw == "constant efficiency" else 70 + n % 5
        )
        for n in range(14)
    ]
    commit_days = [
        row["day"]
        for row in nights
        if flaw == "constant efficiency" or at(row["day"]).weekday() < 5
    ]
    inputs.add("raw_sleep", *nights)
    inputs.add(
        "raw_commits", *({"pushed_at": f"{day}T12:00:00Z"} for day in commit_days)
    )
    assert_rows_equal(
        inputs.run(commit_rate.commit_rate_model),
        [(term, None, None, 14) for term in commit_rate.FEATURES],
    )


def test_daily_rhythm_fit_matches_least_squares(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    for device_id, readings in (
        table(data_dir, "timed_events").query("30 <= bpm <= 120").groupby("device_id")
    ):
        if readings.event_ts.dt.hour.nunique() >= 6:
            angle = (
                2
                * np.pi
                * (
                    (readings.event_ts - readings.event_ts.dt.normalize())
                    / pd.Timedelta(days=1)
                )
            )
            intercept, a, b = fit_least_squares(
                np.column_stack([np.cos(angle), np.sin(angle)]),
                readings.bpm.astype(float),
            )
            cosinor_params = [
                intercept,
                np.hypot(a, b),
                np.arctan2(b, a) * 12 / np.pi % 24,
            ]
            expected.append((device_id, len(readings), *map(float, cosinor_params)))
    assert_rows_equal(rhythm.daily_rhythm_fit(spark, str(data_dir)), expected)


def test_daily_rhythm_fit_requires_six_distinct_hours_and_has_null_peak_when_flat(
    inputs,
):
    def make_events(device_id, hours, bpm=60):
        timestamps = [at(f"2024-01-01 {hour:02}:30") for hour in hours]
        return [
            {"id": 1, "device_id": device_id, "event_ts": event_ts, "bpm": bpm}
            for event_ts in timestamps
        ]

    inputs.add(
        "heart_events",
        *make_events("flat", range(18, 24)),
        *make_events("brief", [0, *range(5)]),
    )
    inputs.add(
        "heart_events",
        *make_events("brief", [7], bpm=121),
        *make_events("brief", [8], bpm=None),
        *make_events(None, range(9)),
    )
    assert_rows_equal(
        inputs.run(rhythm.daily_rhythm_fit), [("flat", 6, 60.0, 0.0, None)]
    )


def test_outlier_scores_match_squared_mahalanobis_distance(spark, any_data):
    sessions = table(any_data, "complete_sessions")
    nights = sessions.groupby(["subject_id", "day"]).agg(
        dict(zip(SLEEP_MEASURES, ["max", "max", "min"]))
    )
    nights = nights[nights.groupby("subject_id").hours.transform("count") >= 14]
    deviations = (nights - nights.groupby("subject_id").transform("mean")).to_numpy()
    nights["score"] = (
        deviations @ np.linalg.inv(deviations.T @ deviations / len(nights)) * deviations
    ).sum(axis=1)

    expected = nights[nights.score > 4].reset_index()
    assert len(expected)
    assert_rows_equal(
        outliers.unusual_nights(spark, str(any_data), min_score=4),
        expected.itertuples(index=False),
    )


def test_singular_covariance_yields_no_outliers(inputs):
    inputs.add(
        "raw_sleep",
        *(make_sleep_record(n, 25560, 80 + n % 2, 50 + n % 3) for n in range(40)),
        make_sleep_record(40, 25560, 5),
    )
    assert inputs.run(outliers.unusual_nights).isEmpty()
    assert (
        inputs.stored("models.night_means").count(),
        inputs.stored("models.night_covariance").count(),
    ) == (1, 9)
