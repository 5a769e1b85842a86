"""Poisson regression of daily commit counts on the same day's sleep."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    explode,
    lit,
    log,
    map_from_arrays,
    try_divide,
    when,
    zeroifnull,
)

from dayweave.functions.measures import NIGHT_SECONDS_BOUNDS, SCORE_BOUNDS, hours
from dayweave.functions.times import is_weekend
from dayweave.learning.matrices import is_singular, build_symmetric_matrix, weighted_sum
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

FEATURES = ["sleep_hours", "efficiency", "weekend"]

# Newton's method converges quadratically, so the step after one this small would be about 1e-10.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def build_daily_features(sleep: DataFrame, commits: DataFrame) -> DataFrame:
    """Build the ``FEATURES`` and ``outcome`` for each day with plausible sleep, excluding subjects with no commits."""
    is_plausible = NIGHT_SECONDS_BOUNDS.contain(
        "total_sleep_duration"
    ) & SCORE_BOUNDS.contain("efficiency")
    daily_sleep = daily.aggregate_daily(
        sleep,
        sleep_hours=hours(F.max(when(is_plausible, col("total_sleep_duration")))),
        efficiency=F.max(when(is_plausible, col("efficiency"))),
    )
    daily_features = daily_sleep.join(
        daily.commit_counts(commits), SUBJECT_DAY_KEY, "left"
    ).withColumns(
        {
            "weekend": is_weekend("day").cast("double"),
            "outcome": zeroifnull("commit_count"),
        }
    )
    subject_window = Window.partitionBy("subject_id")
    # The per-subject intercept absorbs any shift. Centring on the midrange keeps the exponentials small
    # and makes a feature that is constant for the subject exactly zero.
    midranges = {
        name: (F.min(name).over(subject_window) + F.max(name).over(subject_window)) / 2
        for name in FEATURES
    }
    centred = [
        (col(name) - midrange).alias(name) for name, midrange in midranges.items()
    ]
    total_commits = F.sum("outcome").over(subject_window).alias("total")
    return (
        daily_features.select("subject_id", "outcome", total_commits, *centred)
        .filter(col("total") > 0)
        .drop("total")
    )


def fit_poisson(training_data: DataFrame, features: Sequence[str]) -> np.ndarray | None:
    """Fit maximum-likelihood coefficients with per-subject intercepts; return None unless unique and finite.

    Given the coefficients, each subject's optimal intercept has a closed form. Substituting it gives a
    profile likelihood of the coefficients alone, so each Newton step takes one aggregation regardless
    of the number of subjects.
    """
    coefficients = np.zeros(len(features))
    current = _profile_likelihood(training_data, features, coefficients)
    initial_information = np.diag(current.information)
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        # The information matrix also becomes singular when the coefficients diverge to infinity.
        if is_singular(current.information, initial_information):
            return None
        step = np.linalg.solve(current.information, current.gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return coefficients + step
        candidate = _profile_likelihood(
            training_data, features, coefficients + step_size * step
        )
        if candidate.value >= current.value or np.isclose(
            candidate.value, current.value, rtol=1e-12, atol=0
        ):
            coefficients = coefficients + step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(
        f"The Poisson fit did not settle within {_MAX_ITERATIONS} passes"
    )


def _profile_likelihood(
    training_data: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> _Likelihood:
    rate = col("rate")
    outcome = col("outcome")
    total = F.sum("outcome")
    linear_predictor = weighted_sum(coefficients, features)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(rate * value), F.sum(rate))

    def covariance(a: str, b: str) -> Column:
        return total * (
            weighted_mean(col(a) * col(b))
            - weighted_mean(col(a)) * weighted_mean(col(b))
        )

    subject_stats = (
        training_data.withColumn("rate", exp(linear_predictor))
        .groupBy("subject_id")
        .agg(
            (F.sum(outcome * linear_predictor) - total * log(F.sum(rate))).alias(
                "value"
            ),
            *(
                (F.sum(outcome * col(a)) - total * weighted_mean(col(a))).alias(
                    f"gradient_{a}"
                )
                for a in features
            ),
            *(
                covariance(a, b).alias(f"information_{a}_{b}")
                for a in features
                for b in features
                if a <= b
            ),
        )
    )
    sums = subject_stats.agg(
        F.sum("value"),
        array(*(F.sum(f"gradient_{feature}") for feature in features)),
        build_symmetric_matrix(lambda a, b: F.sum(f"information_{a}_{b}"), features),
    )
    return _Likelihood(*(np.array(component, float) for component in sums.first()))


def commit_rate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the effect of sleep on daily commits, controlling for each subject's baseline rate and weekends."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    training_data = materialize(
        build_daily_features(
            read_staging(warehouse, "sleep"), read_staging(warehouse, "commits")
        )
    )
    fit = fit_poisson(training_data, FEATURES)
    coefficients = lit([None] * len(FEATURES) if fit is None else fit.tolist()).cast(
        "array<double>"
    )
    terms = explode(map_from_arrays(lit(FEATURES), coefficients)).alias(
        "term", "coefficient"
    )
    estimates = training_data.agg(count("*").alias("days")).select(terms, "days")
    return estimates.select(
        "term", "coefficient", exp("coefficient").alias("rate_ratio"), "days"
    )
