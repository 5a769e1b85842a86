"""Least-squares cosinor models of each device's 24-hour heart-rate rhythm."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    atan2,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    hypot,
    lit,
    pmod,
    sin,
    try_divide,
    var_pop,
    when,
)

from dayweave.functions.measures import RESTING_BPM_BOUNDS
from dayweave.functions.times import MICROS_PER_SECOND, epoch_micros
from dayweave.models import heart
from dayweave.sources.warehouse import Warehouse

_MIN_HOURS_COVERED = 6
_AMPLITUDE_TOLERANCE = 1e-6
_RADIANS_PER_HOUR = math.tau / 24
_MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def fit_cosinor_models(readings: DataFrame) -> DataFrame:
    """Fit the mean level, amplitude and peak hour for devices with readings in six or more hours of the day.

    A phase-shifted cosine is a linear combination of a cosine and a sine, so the fit needs only a single
    aggregation of their covariances with the heart rate.
    """
    hour = pmod(epoch_micros("event_ts"), lit(24 * _MICROS_PER_HOUR)) / _MICROS_PER_HOUR
    angle = col("hour") * _RADIANS_PER_HOUR
    features_df = readings.withColumn("hour", hour).withColumns(
        {"cos": cos(angle), "sin": sin(angle)}
    )
    hour_bit = call_function("shiftleft", lit(1), col("hour").cast("int"))

    def solve_coefficient(term_col: str, other_col: str) -> Column:
        covariance = covar_pop("cos", "sin")
        numerator = (
            covar_pop(term_col, "bpm") * var_pop(other_col)
            - covar_pop(other_col, "bpm") * covariance
        )
        return try_divide(
            numerator, var_pop("cos") * var_pop("sin") - covariance * covariance
        )

    cos_coef = solve_coefficient("cos", "sin")
    sin_coef = solve_coefficient("sin", "cos")
    amplitude = hypot(cos_coef, sin_coef)
    peak_hour = (atan2(sin_coef, cos_coef) / _RADIANS_PER_HOUR + 24) % 24
    fits = features_df.groupBy("device_id").agg(
        count("*").alias("readings"),
        (avg("bpm") - cos_coef * avg("cos") - sin_coef * avg("sin")).alias(
            "mean_level"
        ),
        amplitude.alias("amplitude"),
        when(amplitude >= _AMPLITUDE_TOLERANCE, peak_hour).alias("peak_hour"),
        bit_count(bit_or(hour_bit)).alias("hours_covered"),
    )
    return fits.filter(col("hours_covered") >= _MIN_HOURS_COVERED).drop("hours_covered")


def daily_rhythm_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each device's daily heart-rate rhythm, using only resting-range readings to exclude exercise."""
    return fit_cosinor_models(
        heart.readings(
            Warehouse(spark, data_dir, out_dir).heart_log(), RESTING_BPM_BOUNDS
        )
    )
