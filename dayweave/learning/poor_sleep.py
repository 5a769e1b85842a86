"""Logistic regression that predicts poor sleep from data available the evening before."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    exp,
    greatest,
    hour,
    isnull,
    lit,
    log,
    unix_date,
)

from dayweave import defaults
from dayweave.analytics.habits import LATE_NIGHT_START_HOUR
from dayweave.functions.measures import SCORE_BOUNDS
from dayweave.functions.times import is_weekend
from dayweave.learning.evaluation import write_evaluation_metrics
from dayweave.learning.matrices import weighted_sum
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.sources.frames import create_local_df
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

POOR_EFFICIENCY_THRESHOLD = 80

FEATURES = [
    "usual_margin",
    "poor_log_odds",
    "recent_change",
    "last_night_change",
    "inexperience",
    "thousand_steps",
    "lacks_steps",
    "coded_late",
    "weekend",
]

# Clip each night's margin from the efficiency threshold so that a faulty reading cannot skew a mean.
_MAX_MARGIN = 20.0
_REG_PARAM = 1e-3
_MAX_ITERATIONS = 1_000


def build_night_features(
    sleep: DataFrame, activity: DataFrame, commits: DataFrame
) -> DataFrame:
    """Build each night's ``poor`` label and ``FEATURES``. Features use only data from earlier days."""

    def shift_to_next_day(daily_df: DataFrame) -> DataFrame:
        return daily_df.withColumn("day", date_add("day", 1))

    late_commit_flags = daily.aggregate_daily(
        commits, coded_late=bool_or(hour("committed_at") >= LATE_NIGHT_START_HOUR)
    )
    nights = (
        daily.aggregate_daily(sleep, efficiency=F.max(SCORE_BOUNDS.keep("efficiency")))
        .join(shift_to_next_day(daily.steps(activity)), SUBJECT_DAY_KEY, "left")
        .join(shift_to_next_day(late_commit_flags), SUBJECT_DAY_KEY, "left")
        .withColumn("poor", col("efficiency") < POOR_EFFICIENCY_THRESHOLD)
        .withColumn(
            "margin",
            greatest(col("efficiency") - POOR_EFFICIENCY_THRESHOLD, lit(-_MAX_MARGIN)),
        )
        .withColumn("day_number", unix_date("day"))
    )

    subject_window = Window.partitionBy("subject_id").orderBy("day_number")
    history_window = subject_window.rowsBetween(Window.unboundedPreceding, -1)
    history_count = count("*").over(history_window)
    poor_count = count_if("poor").over(history_window)

    def margin_change(lookback_days: int) -> Column:
        return avg("margin").over(
            subject_window.rangeBetween(-lookback_days, -1)
        ) - avg("margin").over(history_window)

    feature_exprs = {
        # Adding 1 to the count shrinks short histories towards the prior learned through ``inexperience``.
        "usual_margin": F.sum("margin").over(history_window) / (history_count + 1),
        "poor_log_odds": log((poor_count + 1) / (history_count - poor_count + 1)),
        "recent_change": margin_change(7),
        "last_night_change": margin_change(1),
        "inexperience": 1 / (history_count + 1),
        "thousand_steps": col("steps") / 1000,
        "lacks_steps": isnull("steps"),
        "coded_late": col("coded_late"),
        "weekend": is_weekend("day"),
    }
    feature_cols = [feature_exprs[name].cast("double").alias(name) for name in FEATURES]
    return nights.select(*SUBJECT_DAY_KEY, "poor", *feature_cols).fillna(0.0, FEATURES)


def fit_classifier(train_df: DataFrame) -> dict[str, float]:
    """Fit a lightly regularised logistic model. Return its ``intercept`` and coefficients, all zero for empty input."""
    if train_df.isEmpty():
        return dict.fromkeys(["intercept", *FEATURES], 0.0)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    labelled_df = assembled_df.select(
        "features", col("poor").cast("double").alias("label")
    )
    model = LogisticRegression(
        family="binomial", regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS
    ).fit(labelled_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The logistic fit did not settle within {_MAX_ITERATIONS} passes"
        )
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.toArray().tolist())),
    }


def poor_sleep_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    held_out_from: date = defaults.HOLDOUT_START_DAY,
) -> DataFrame:
    """Predict the probability that sleep efficiency is below 80 for each night from ``held_out_from`` on.

    Writes the coefficients to ``models.poor_sleep`` and the holdout Brier score to ``evaluation.poor_sleep``,
    along with the score of a baseline that always predicts the training set's positive rate.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    nights = materialize(
        build_night_features(
            *(
                read_staging(warehouse, feed)
                for feed in ("sleep", "activity", "commits")
            )
        )
    )
    train_df = nights.filter(col("day") < held_out_from)
    model = fit_classifier(train_df)
    coefficients_df = create_local_df(
        spark, list(model.items()), "term string, coefficient double"
    )
    warehouse.table("models.poor_sleep").replace(coefficients_df)

    log_odds = model["intercept"] + weighted_sum(
        [model[name] for name in FEATURES], FEATURES
    )
    holdout_df = nights.filter(col("day") >= held_out_from)
    predictions = holdout_df.select(
        *SUBJECT_DAY_KEY, "poor", (1 / (1 + exp(-log_odds))).alias("probability")
    )

    label = col("poor").cast("double")
    positive_rate = train_df.agg(avg(label)).first()[0]
    write_evaluation_metrics(
        warehouse,
        "poor_sleep",
        predictions,
        nights=count("*"),
        brier=avg(F.pow(label - col("probability"), 2)),
        baseline_brier=avg(F.pow(label - lit(positive_rate), 2)),
    )
    return predictions
