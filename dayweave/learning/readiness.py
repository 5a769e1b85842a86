"""Linear regression that predicts readiness from sleep duration and quality."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, covar_pop, lit, sqrt

from dayweave import defaults
from dayweave.functions.measures import SCORE_BOUNDS
from dayweave.learning.evaluation import write_evaluation_metrics
from dayweave.learning.matrices import is_singular, build_symmetric_matrix, weighted_sum
from dayweave.models import daily
from dayweave.models.staging import read_staging
from dayweave.sources.frames import create_local_df
from dayweave.sources.warehouse import Warehouse

FEATURES = ["sleep_hours", "efficiency", "resting_rate"]


def fit_least_squares(
    df: DataFrame, feature_cols: list[str], target_col: str
) -> dict[str, float] | None:
    """Fit OLS in one pass and return the ``intercept`` and coefficients, or None if the solution is not unique."""
    columns = [*feature_cols, target_col]
    moments = df.agg(
        array(*(avg(name) for name in columns)).alias("means"),
        build_symmetric_matrix(covar_pop, columns).alias("covariance"),
    ).first()
    means = np.array(moments.means, float)
    covariance = np.array(moments.covariance, float)
    if is_singular(covariance[:-1, :-1]):
        return None
    coefficients = np.linalg.solve(covariance[:-1, :-1], covariance[:-1, -1])
    return {
        "intercept": float(means[-1] - coefficients @ means[:-1]),
        **dict(zip(feature_cols, coefficients.tolist())),
    }


def _predict(model: dict[str, float] | None) -> Column:
    if model is None:
        return lit(None).cast("double")
    return model["intercept"] + weighted_sum(
        [model[name] for name in FEATURES], FEATURES
    )


def readiness_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    held_out_from: date = defaults.HOLDOUT_START_DAY,
) -> DataFrame:
    """Train on sessions before ``held_out_from`` and predict readiness for the rest, including unlabelled ones.

    Writes the coefficients to ``models.readiness`` and the holdout error metrics to ``evaluation.readiness``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    sleep = read_staging(warehouse, "sleep").withColumn(
        "readiness_score", SCORE_BOUNDS.keep("readiness_score")
    )
    train_df = daily.complete_sessions(sleep.filter(col("day") < held_out_from))
    model = fit_least_squares(
        train_df.dropna(subset="readiness_score"), FEATURES, "readiness_score"
    )
    terms = list((model or {}).items())
    warehouse.table("models.readiness").replace(
        create_local_df(spark, terms, "term string, coefficient double")
    )

    holdout_df = daily.complete_sessions(sleep.filter(col("day") >= held_out_from))
    predictions = holdout_df.select(
        "subject_id", "id", "day", "readiness_score", _predict(model).alias("predicted")
    )
    predictions = warehouse.store("predictions.readiness", predictions)
    error = col("predicted") - col("readiness_score")
    metrics = {
        "rows": count(error),
        "rmse": sqrt(avg(error * error)),
        "mae": avg(F.abs(error)),
    }
    write_evaluation_metrics(warehouse, "readiness", predictions, **metrics)
    return predictions
