"""Full builds of the model layers: ``staging`` views, then ``intermediate`` and ``marts`` tables.

Each table is built from its persisted upstream table and replaced atomically, so a failed build leaves
every table readable.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dayweave.models import marts
from dayweave.models.staging import MODELS, publish_staging_view, read_staging
from dayweave.parallel import run_in_parallel
from dayweave.sources.warehouse import Warehouse

HEALTH_WEATHER_TABLE = "intermediate.daily_health_weather"
DAILY_MART = "marts.daily_wellness"
WEEKLY_MART = "marts.weekly_summary"
ACTIVITY_MART = "marts.weekly_activity"


def build_health_weather(warehouse: Warehouse) -> DataFrame:
    def build_df() -> DataFrame:
        return marts.sleep_with_weather(
            read_staging(warehouse, "sleep"), read_staging(warehouse, "weather")
        )

    return _publish_with_staging_views(
        warehouse, HEALTH_WEATHER_TABLE, build_df, staged_feeds=["sleep", "weather"]
    )


def build_daily_mart(warehouse: Warehouse) -> DataFrame:
    def build_df() -> DataFrame:
        return marts.daily_wellness(
            build_health_weather(warehouse), read_staging(warehouse, "commits")
        )

    return _publish_with_staging_views(
        warehouse, DAILY_MART, build_df, staged_feeds=["commits"]
    )


def build_weekly_mart(warehouse: Warehouse) -> DataFrame:
    return _publish_with_staging_views(
        warehouse,
        WEEKLY_MART,
        lambda: marts.weekly_summary(build_daily_mart(warehouse)),
        staged_feeds=[],
    )


def _publish_with_staging_views(
    warehouse: Warehouse,
    name: str,
    build_df: Callable[[], DataFrame],
    staged_feeds: Sequence[str],
) -> DataFrame:
    """Run :func:`publish_table` while concurrently publishing the table's upstream staging views."""
    view_publishers = [
        partial(publish_staging_view, warehouse, feed) for feed in staged_feeds
    ]
    return run_in_parallel(
        warehouse.spark,
        lambda: publish_table(warehouse, name, build_df()),
        *view_publishers,
    )[0]


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df``, publish a view over it, and return the persisted data."""
    table = warehouse.table(name).replace(df)
    warehouse.create_view(name, f"SELECT * FROM parquet.`{table.location}`")
    return table.read()


def daily_health_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the intermediate table: each day's longest sleep session joined to that day's weather observations."""
    return build_health_weather(Warehouse(spark, data_dir, out_dir))


def daily_wellness_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the layers up to the daily mart: sleep, weather and commit count for each day with sleep."""
    return build_daily_mart(Warehouse(spark, data_dir, out_dir))


def weekly_summary_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all layers and return the weekly mart: sleep, temperature and commits per subject and week."""
    return build_weekly_mart(Warehouse(spark, data_dir, out_dir))


def daily_wellness_with_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a table joining all four sources, partitioned by day, with exactly one row per subject and day."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    overview_df = marts.daily_overview(
        **{feed: read_staging(warehouse, feed) for feed in MODELS}
    )
    return warehouse.store("marts.daily_overview", overview_df, partition_by="day")


def weekly_activity_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the weekly mart of steps, calories, distance and sedentary time, deduplicating restated days."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    build_df = partial(marts.weekly_activity, read_staging(warehouse, "activity"))
    return _publish_with_staging_views(
        warehouse, ACTIVITY_MART, build_df, staged_feeds=["activity"]
    )
