"""Multivariate outlier detection for nightly sleep measures, relative to each subject's baseline."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from dayweave.learning.matrices import is_singular, build_symmetric_matrix, weighted_sum
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.sources.frames import create_local_df
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

MEASURES = ["sleep_hours", "efficiency", "resting_rate"]
_DEVIATION_COLUMNS = [f"{name}_deviation" for name in MEASURES]
_MIN_NIGHTS = 14


def aggregate_nightly_measures(sleep: DataFrame) -> DataFrame:
    """Return the best value of each measure per subject and day, using only sessions with all measures valid."""
    return daily.aggregate_daily(
        daily.complete_sessions(sleep),
        sleep_hours=F.max("sleep_hours"),
        efficiency=F.max("efficiency"),
        resting_rate=F.min("resting_rate"),
    )


def compute_subject_means(nights: DataFrame) -> DataFrame:
    """Compute the mean of each measure for subjects with enough nights to establish a baseline."""
    mean_exprs = [avg(name).alias(f"mean_{name}") for name in MEASURES]
    return (
        nights.groupBy("subject_id")
        .agg(count("*").alias("nights"), *mean_exprs)
        .filter(col("nights") >= _MIN_NIGHTS)
    )


def squared_mahalanobis(covariance: np.ndarray, deviation_cols: list[str]) -> Column:
    """Return the squared Mahalanobis distance, or null if the covariance matrix is singular."""
    if is_singular(covariance):
        return lit(None).cast("double")
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance))
    return sum(
        F.pow(weighted_sum(weights, deviation_cols), 2) for weights in whitening_matrix
    )


def unusual_nights(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_score: float = 16.0,
) -> DataFrame:
    """Return the nights whose outlier score exceeds ``min_score``.

    The score is the squared Mahalanobis distance from the subject's means, with covariance pooled across
    subjects. Writes the means to ``models.night_means`` and the covariance to ``models.night_covariance``.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    nights = materialize(aggregate_nightly_measures(read_staging(warehouse, "sleep")))
    means = warehouse.store("models.night_means", compute_subject_means(nights))
    deviations = nights.join(means, "subject_id").withColumns(
        {
            deviation_col: col(name) - col(f"mean_{name}")
            for deviation_col, name in zip(_DEVIATION_COLUMNS, MEASURES)
        }
    )

    covariance = deviations.agg(
        build_symmetric_matrix(lambda a, b: avg(col(a) * col(b)), _DEVIATION_COLUMNS)
    ).first()[0]
    covariance_rows = [
        (a, b, value)
        for a, row in zip(MEASURES, covariance)
        for b, value in zip(MEASURES, row)
    ]
    covariance_df = create_local_df(
        spark, covariance_rows, "measure_a string, measure_b string, covariance double"
    )
    warehouse.table("models.night_covariance").replace(covariance_df)

    score = squared_mahalanobis(np.array(covariance, float), _DEVIATION_COLUMNS)
    return deviations.select(*SUBJECT_DAY_KEY, *MEASURES, score.alias("score")).filter(
        col("score") > min_score
    )
