"""Transformations that build the intermediate model and the marts from staging data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnotnull

from dayweave.functions.measures import hours
from dayweave.functions.times import week_start
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.operators.skew import left_join_salted

# Staging weather columns used by the marts.
WEATHER_COLUMNS = ["temp_f", "humidity", "weather_main"]


def join_weather(daily_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join daily rows to weather observations on subject and UTC day.

    A day with several observations fans out on purpose, so the uniqueness and continuity tests can report it.
    """
    return left_join_salted(
        daily_df,
        weather.select(*SUBJECT_DAY_KEY, *WEATHER_COLUMNS),
        SUBJECT_DAY_KEY,
        crowded="right",
    )


def sleep_with_weather(sleep: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the intermediate model by joining each day's main sleep session to that day's weather."""
    return join_weather(daily.select_main_sleep(sleep), weather)


def daily_wellness(health_weather: DataFrame, commits: DataFrame) -> DataFrame:
    """Build the daily mart by adding daily commit counts to the output of :func:`sleep_with_weather`."""
    return _to_daily_mart(
        left_join_salted(
            health_weather,
            daily.commit_counts(commits),
            SUBJECT_DAY_KEY,
            crowded="left",
        )
    )


def daily_wellness_from_staging(
    sleep: DataFrame, weather: DataFrame, commits: DataFrame
) -> DataFrame:
    """Build the daily mart directly from staging. Commits join before the weather fan-out, so need no salting."""
    daily_df = daily.select_main_sleep(sleep).join(
        daily.commit_counts(commits), SUBJECT_DAY_KEY, "left"
    )
    return _to_daily_mart(join_weather(daily_df, weather))


def _to_daily_mart(daily_df: DataFrame) -> DataFrame:
    mart_df = daily_df.select(
        *SUBJECT_DAY_KEY, "sleep_score", "sleep_hours", *WEATHER_COLUMNS, "commit_count"
    )
    return mart_df.withColumnRenamed("weather_main", "weather_condition").fillna(
        0, "commit_count"
    )


def count_mart_rows_per_day(sleep: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the daily mart's row count (``copies``) per subject and non-null day without building the mart."""
    sleep_days = daily.aggregate_daily(sleep, sessions=count("*")).drop("sessions")
    return sleep_days.join(
        daily.aggregate_daily(weather, copies=count("*")), SUBJECT_DAY_KEY, "left"
    ).fillna(1, "copies")


def weekly_summary(wellness: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`daily_wellness` by subject and week, starting on Monday."""
    return wellness.groupBy("subject_id", week_start("day").alias("week_start")).agg(
        avg("sleep_score").alias("avg_sleep_score"),
        avg("sleep_hours").alias("avg_sleep_hours"),
        F.sum("commit_count").alias("total_commits"),
        avg("temp_f").alias("avg_temp_f"),
        count("*").alias("days_tracked"),
    )


def weekly_activity(activity: DataFrame) -> DataFrame:
    """Aggregate the current activity record of each non-null day by subject and week, starting on Monday."""
    measures = [
        "steps",
        "activity_score",
        "active_calories",
        "equivalent_walking_distance",
        "sedentary_time",
    ]
    daily_activity = daily.current_activity(activity, measures).filter(isnotnull("day"))
    return daily_activity.groupBy(
        "subject_id", week_start("day").alias("week_start")
    ).agg(
        count("*").alias("days_tracked"),
        avg("activity_score").alias("avg_activity_score"),
        F.sum("steps").alias("total_steps"),
        F.sum("active_calories").alias("total_active_calories"),
        (F.sum("equivalent_walking_distance") / 1000).alias("total_distance_km"),
        hours(avg("sedentary_time")).alias("avg_sedentary_hours"),
    )


def daily_overview(
    sleep: DataFrame, activity: DataFrame, weather: DataFrame, commits: DataFrame
) -> DataFrame:
    """Join all four sources into exactly one row per subject and day with sleep or activity.

    Each source is reduced to that grain first, so the joins reuse its shuffle and do not fan out.
    """
    daily_activity = daily.current_activity(activity, ["steps", "activity_score"])
    latest_weather = daily.get_latest_observations(weather).select(
        *SUBJECT_DAY_KEY, "temp_f", col("weather_main").alias("weather_condition")
    )
    return (
        daily.select_main_sleep(sleep)
        .join(daily_activity, SUBJECT_DAY_KEY, "full")
        .filter(isnotnull("day"))
        .join(latest_weather, SUBJECT_DAY_KEY, "left")
        .join(
            daily.aggregate_daily(commits, commit_count=count_distinct("sha")),
            SUBJECT_DAY_KEY,
            "left",
        )
        .fillna(0, "commit_count")
    )
