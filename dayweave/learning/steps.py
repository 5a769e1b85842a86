"""Seven-day forecast of daily steps from each subject's weekday and weekend averages."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    when,
)

from dayweave import defaults
from dayweave.functions.times import is_weekend
from dayweave.learning.evaluation import write_evaluation_metrics
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.sources.warehouse import Warehouse

_MIN_HISTORY_DAYS = 14
_HORIZON_DAYS = 7
# Half-life of the exponentially decaying recency weights.
_HALF_LIFE_DAYS = 56
# Weight, in days, of the prior that shrinks weekday and weekend levels towards the subject's overall mean.
_PRIOR_DAYS = 3


def forecast_week(history: DataFrame, first_day: date) -> DataFrame:
    """Return a seven-day ``forecast`` for each subject with enough days of ``steps`` in ``history``.

    The forecast is the recency-weighted mean for the day type (weekday or weekend). Averaging on a
    square-root scale dampens high outliers and approximates the median, which minimises absolute error.
    """
    sqrt_steps = sqrt("steps")
    recency_weight = F.pow(0.5, datediff(lit(first_day), "day") / _HALF_LIFE_DAYS)

    def estimate_level(on_weekend: bool) -> Column:
        weight = when(is_weekend("day") == on_weekend, recency_weight).otherwise(0.0)
        return F.pow(
            (F.sum(weight * sqrt_steps) + _PRIOR_DAYS * avg(sqrt_steps))
            / (F.sum(weight) + _PRIOR_DAYS),
            2,
        )

    subject_stats = history.groupBy("subject_id").agg(
        count("*").alias("days"),
        estimate_level(on_weekend=False).alias("weekday_level"),
        estimate_level(on_weekend=True).alias("weekend_level"),
        max_by("steps", "day").alias("last_steps"),
    )
    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(_HORIZON_DAYS - 1))
    )
    subject_days = subject_stats.filter(col("days") >= _MIN_HISTORY_DAYS).withColumn(
        "day", explode(forecast_dates)
    )
    forecast = when(is_weekend("day"), col("weekend_level")).otherwise(
        col("weekday_level")
    )
    return subject_days.select(
        *SUBJECT_DAY_KEY, forecast.alias("forecast"), "last_steps"
    )


def steps_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = defaults.FORECAST_START_DAY,
) -> DataFrame:
    """Forecast the week starting on ``first_day`` using only earlier data, and evaluate it against actuals.

    Writes the forecasts to ``predictions.steps`` and their mean absolute error to ``evaluation.steps``,
    along with the error of a naive baseline that repeats the last observed value.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    steps = daily.steps(read_staging(warehouse, "activity"))
    actuals = steps.filter(col("day") >= first_day).withColumnRenamed(
        "steps", "actual_steps"
    )
    joined_df = forecast_week(steps.filter(col("day") < first_day), first_day).join(
        actuals, SUBJECT_DAY_KEY, "left"
    )
    forecasts = warehouse.store(
        "predictions.steps",
        joined_df.select(*SUBJECT_DAY_KEY, "forecast", "actual_steps", "last_steps"),
    )
    write_evaluation_metrics(
        warehouse,
        "steps",
        forecasts,
        days=count("actual_steps"),
        mae=avg(F.abs(col("forecast") - col("actual_steps"))),
        baseline_mae=avg(F.abs(col("last_steps") - col("actual_steps"))),
    )
    return forecasts
