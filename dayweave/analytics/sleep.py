"""Sleep and recovery trends, per subject and for the whole population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    first,
    isnotnull,
    lead,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from dayweave.functions.measures import Bounds, hours
from dayweave.functions.statistics import t_test_p_value
from dayweave.functions.times import week_start
from dayweave.models import daily
from dayweave.models.staging import read_staging
from dayweave.operators.ranks import percentile, with_cumulative_counts
from dayweave.operators.rows import with_pushdown_barrier, join_null_safe
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

_SIGNIFICANCE_LEVEL = 0.05
# A residual sum of squares below this is treated as an exact fit, for which the t statistic is undefined.
_EXACT_FIT_TOLERANCE = 1e-12
_BASELINE_DAYS = 28
_MIN_BASELINE_DAYS = 7
_STAGES = ("deep", "rem", "light")
_STAGE_SECONDS_BOUNDS = Bounds(0, 86_400)


def forward_fill_date_spine(observations: DataFrame) -> DataFrame:
    """Build a date spine from each subject's first to last observation and forward-fill ``sleep_hours``."""
    next_observed_day = lead("day").over(
        Window.partitionBy("subject_id").orderBy("day")
    )
    spans = observations.withColumn(
        "span", coalesce(datediff(next_observed_day, "day"), lit(1))
    )
    date_spine = spans.withColumn(
        "days_since_observed", explode(sequence(lit(0), col("span") - 1))
    )
    return date_spine.select(
        "subject_id",
        date_add("day", "days_since_observed").alias("day"),
        when(col("days_since_observed") == 0, col("sleep_hours")).alias("sleep_hours"),
        col("sleep_hours").alias("filled_hours"),
        "days_since_observed",
    )


def fit_weekly_trends(nights: DataFrame) -> DataFrame:
    """Fit a least-squares slope to each subject's weekly mean sleep hours and t-test it against zero."""
    week = unix_date(week_start("day")).alias("monday")
    weekly_means = nights.groupBy("subject_id", week).agg(
        avg("sleep_hours").alias("hours")
    )
    subject_window = Window.partitionBy("subject_id")
    x, y = col("x"), col("y")
    centred = weekly_means.select(
        "subject_id",
        ((col("monday") - avg("monday").over(subject_window)) / 7).alias("x"),
        (col("hours") - avg("hours").over(subject_window)).alias("y"),
    ).withColumn(
        "slope",
        try_divide(
            F.sum(x * y).over(subject_window), F.sum(x * x).over(subject_window)
        ),
    )
    # Sum squared residuals directly: deriving them from the sums of squares would hide an exact fit in rounding error.
    fits = centred.groupBy("subject_id").agg(
        count("*").alias("weeks"),
        first("slope").alias("slope"),
        F.sum(x * x).alias("spread"),
        F.sum(F.pow(y - col("slope") * x, 2)).alias("residual"),
    )
    degrees_of_freedom = col("weeks") - 2
    standard_error = sqrt(col("residual") / degrees_of_freedom / col("spread"))
    return (
        fits.filter(degrees_of_freedom > 0)
        .withColumn(
            "t_stat",
            when(
                col("residual") >= _EXACT_FIT_TOLERANCE, col("slope") / standard_error
            ),
        )
        .withColumn(
            "significant",
            t_test_p_value(col("t_stat"), degrees_of_freedom) < _SIGNIFICANCE_LEVEL,
        )
        .drop("spread", "residual")
    )


def compute_sleep_stage_shares(sleep: DataFrame) -> DataFrame:
    """Compute each stage's share of staged sleep and its week-over-week change, per subject and week.

    Only sessions with a date and all three stage durations between 0 and 24 hours are included.
    """
    duration_columns = [f"{stage}_sleep_duration" for stage in _STAGES]
    sessions = with_pushdown_barrier(sleep, "day", *duration_columns).filter(
        isnotnull("day")
    )
    for column in duration_columns:
        sessions = sessions.filter(_STAGE_SECONDS_BOUNDS.contain(column))
    total_stage_seconds = sum(F.sum(column) for column in duration_columns)
    weekly_shares = sessions.groupBy(
        "subject_id", week_start("day").alias("week_start")
    ).agg(
        count("*").alias("sessions"),
        *(
            try_divide(F.sum(f"{stage}_sleep_duration"), total_stage_seconds).alias(
                f"{stage}_share"
            )
            for stage in _STAGES
        ),
    )
    prev_week_window = (
        Window.partitionBy("subject_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_shares.withColumns(
        {
            f"{stage}_change": col(f"{stage}_share")
            - F.max(f"{stage}_share").over(prev_week_window)
            for stage in _STAGES
        }
    )


def compare_to_rolling_baseline(resting_rates: DataFrame) -> DataFrame:
    """Add the subject's mean resting rate over the previous 28 days and the z-score against that baseline."""
    baseline_window = (
        Window.partitionBy("subject_id")
        .orderBy(unix_date("day"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    rate = col("resting_rate")
    with_baseline = resting_rates.withColumns(
        {
            "baseline_days": count(rate).over(baseline_window),
            "baseline_rate": avg(rate).over(baseline_window),
            "deviation": stddev_samp(rate).over(baseline_window),
        }
    )
    z_score = try_divide(rate - col("baseline_rate"), col("deviation"))
    has_baseline = col("baseline_days") >= _MIN_BASELINE_DAYS
    return with_baseline.withColumn("z_score", when(has_baseline, z_score)).drop(
        "deviation"
    )


def build_population_rollup(nights: DataFrame) -> DataFrame:
    """Aggregate subject and night counts, mean sleep and exact percentiles, per week and overall (null week)."""
    weekly = nights.select(
        "subject_id",
        week_start("day").alias("week_start"),
        col("sleep_hours").alias("value"),
    )
    value_counts = materialize(
        weekly.groupingSets(
            [["week_start", "value"], ["value"]], "week_start", "value"
        ).count()
    )
    distribution = (
        with_cumulative_counts(value_counts, ["week_start"])
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("nights"),
            (F.sum(col("value") * col("count")) / F.sum("count")).alias("avg_hours"),
            percentile(0.1).alias("p10_hours"),
            percentile(0.5).alias("median_hours"),
            percentile(0.9).alias("p90_hours"),
        )
    )
    subject_counts = weekly.rollup("week_start").agg(
        count_distinct("subject_id").alias("subjects")
    )
    return join_null_safe(subject_counts, distribution, ["week_start"])


def daily_spine_filled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a date spine of sleep hours per subject, marking and forward-filling missing days."""
    sleep = read_staging(Warehouse(spark, data_dir, out_dir), "sleep")
    return forward_fill_date_spine(
        daily.aggregate_daily(sleep, sleep_hours=hours(F.max("total_sleep_duration")))
    )


def weekly_sleep_trend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test for a significant sleep trend for each subject with at least three weeks of data."""
    return fit_weekly_trends(
        daily.nights(read_staging(Warehouse(spark, data_dir, out_dir), "sleep"))
    )


def weekly_sleep_stage_mix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each subject's weekly shares of deep, REM and light sleep, with week-over-week changes."""
    return compute_sleep_stage_shares(
        read_staging(Warehouse(spark, data_dir, out_dir), "sleep")
    )


def recovery_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each night's resting heart rate with the subject's trailing four-week baseline."""
    return compare_to_rolling_baseline(
        daily.compute_resting_rates(
            read_staging(Warehouse(spark, data_dir, out_dir), "sleep")
        )
    )


def population_weekly_sleep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll up nightly sleep across all subjects, per week and overall, with exact percentiles."""
    return build_population_rollup(
        daily.nights(read_staging(Warehouse(spark, data_dir, out_dir), "sleep"))
    )
