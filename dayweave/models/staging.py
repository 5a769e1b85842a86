"""Staging models that produce one typed row per raw row.

Dates are parsed strictly, because a bad date would assign a record to the wrong day. Measures are
parsed leniently: non-numeric text becomes null. Nothing is filtered or deduplicated here, so the data
tests see the source records as received.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dayweave.functions.parsing import (
    epoch_date,
    epoch_seconds,
    epoch_time,
    integer,
    number,
    strict_date,
    wall_time,
)
from dayweave.sources.warehouse import CATALOG_LOCK, Warehouse


@dataclass(frozen=True)
class StagingModel:
    """Mappings from column names to SQL expressions over the raw table.

    ``columns`` defines the published view. ``details`` holds extra columns for jobs, which are pruned if
    unused. Between the two, every model has ``day``, the row's reporting date, and ``loaded_at``.
    """

    columns: dict[str, str]
    details: dict[str, str]


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _select_list(columns: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in columns.items()]


MODELS = {
    "sleep": StagingModel(
        columns={
            **_passthrough_columns("subject_id", "id"),
            "day": strict_date("day"),
            "total_sleep_duration": number("total_sleep_duration"),
            "rem_sleep_duration": number("rem_sleep_duration"),
            "deep_sleep_duration": number("deep_sleep_duration"),
            "efficiency": number("efficiency"),
            "hr_lowest": number("lowest_heart_rate"),
            "hr_average": number("average_heart_rate"),
        },
        details={
            "light_sleep_duration": number("light_sleep_duration"),
            "readiness_score": number("readiness.score"),
            **_passthrough_columns("loaded_at"),
        },
    ),
    "activity": StagingModel(
        columns={
            **_passthrough_columns("subject_id", "id"),
            "day": strict_date("day"),
            "activity_score": integer("score"),
            "active_calories": integer("active_calories"),
            "total_calories": integer("total_calories"),
            "steps": integer("steps"),
            "equivalent_walking_distance": integer("equivalent_walking_distance"),
            "sedentary_time": integer("sedentary_time"),
        },
        details={
            "exact_score": number("score"),
            "exact_steps": number("steps"),
            **_passthrough_columns("loaded_at"),
        },
    ),
    "weather": StagingModel(
        columns={
            **_passthrough_columns("subject_id"),
            "dt": epoch_time("dt"),
            "temp_kelvin": number("main.temp"),
            "feels_like_kelvin": number("main.feels_like"),
            "humidity": number("main.humidity"),
            "pressure": number("main.pressure"),
            "wind_speed": number("wind.speed"),
            "weather_main": "get(weather.main, 0)",
            "weather_description": "get(weather.description, 0)",
            "clouds_all": number("clouds.`all`"),
            "temp_f": f"({number('main.temp')} - 273.15D) * 9 / 5 + 32",
        },
        details={
            "day": epoch_date("dt"),
            "dt_text": "dt",
            "dt_seconds": epoch_seconds("dt"),
            **_passthrough_columns("loaded_at"),
        },
    ),
    "commits": StagingModel(
        columns={
            **_passthrough_columns(
                "subject_id", "sha", "repo", "message", "author_name", "author_email"
            ),
            "committed_at": wall_time("pushed_at"),
            **_passthrough_columns("url"),
        },
        details={
            "day": f"CAST({wall_time('pushed_at')} AS DATE)",
            **_passthrough_columns("loaded_at"),
        },
    ),
}


def stage(raw_df: DataFrame, feed: str) -> DataFrame:
    """Convert a feed's raw rows to the typed view and detail columns of its staging model."""
    model = MODELS[feed]
    return raw_df.selectExpr(*_select_list(model.columns | model.details))


def read_staging(warehouse: Warehouse, feed: str) -> DataFrame:
    """Read a feed's current raw table and apply its staging model."""
    return stage(warehouse.raw(feed), feed)


def publish_staging_view(warehouse: Warehouse, feed: str) -> str:
    """Create the ``staging.<feed>`` view over the current raw table for SQL users and return its name."""
    view_name = f"staging.{feed}"
    select_list = ", ".join(_select_list(MODELS[feed].columns))
    return warehouse.create_view(
        view_name, f"SELECT {select_list} FROM parquet.`{warehouse.raw_location(feed)}`"
    )


def _publish_and_read_view(warehouse: Warehouse, feed: str) -> DataFrame:
    with CATALOG_LOCK:
        return warehouse.spark.table(publish_staging_view(warehouse, feed))


def stage_sleep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``staging.sleep``: sleep sessions with a date and numeric measures, durations in seconds."""
    return _publish_and_read_view(Warehouse(spark, data_dir, out_dir), "sleep")


def stage_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``staging.activity``: daily activity records with a date and integer measures."""
    return _publish_and_read_view(Warehouse(spark, data_dir, out_dir), "activity")


def stage_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``staging.weather``: flattened observations with the primary condition and Fahrenheit temperature."""
    return _publish_and_read_view(Warehouse(spark, data_dir, out_dir), "weather")


def stage_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ``staging.commits``: commits with their wall-clock push time, ignoring the time zone offset."""
    return _publish_and_read_view(Warehouse(spark, data_dir, out_dir), "commits")
