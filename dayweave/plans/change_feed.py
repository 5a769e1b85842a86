"""Change feed for snapshot loads: the daily mart days that a load inserts, updates or deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from dayweave.functions.times import week_start
from dayweave.models import feeds, marts
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import stage, read_staging
from dayweave.operators.rows import join_null_safe, union_all
from dayweave.parallel import parallel_map
from dayweave.plans.build import DAILY_MART, WEEKLY_MART, publish_table
from dayweave.plans.ingest import load_snapshot
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

MART_CHANGES_TABLE = "history.mart_changes"

_SOURCE_FEEDS = (feeds.SLEEP, feeds.WEATHER, feeds.COMMITS)
_SUBJECT_WEEK_KEY = ["subject_id", "week_start"]


def diff_daily_marts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per subject and day that differs between two daily marts, counting duplicates.

    Rows for the same day differ only in weather, so sleep and commit values can be taken from any of them.
    """
    is_old = col("side") == "old"
    is_new = col("side") == "new"
    day_metrics = struct(
        struct("sleep_score", "sleep_hours").alias("sleep"), "commit_count"
    )
    by_weather_df = (
        _union_old_and_new(before_df, after_df)
        .groupBy(*SUBJECT_DAY_KEY, "temp_f", "humidity", "weather_condition")
        .agg(
            count_if(is_old).alias("rows_before"),
            count_if(is_new).alias("rows_after"),
            F.max(when(is_old, day_metrics)).alias("old"),
            F.max(when(is_new, day_metrics)).alias("new"),
        )
    )
    by_day_df = by_weather_df.groupBy(SUBJECT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in ("rows_before", "rows_after")),
        *(F.max(name).alias(name) for name in ("old", "new")),
        bool_or(col("rows_before") != col("rows_after")).alias("weather_changed"),
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    return by_day_df.filter(col("weather_changed") | (col("old") != col("new"))).select(
        *SUBJECT_DAY_KEY,
        action.alias("action"),
        "rows_before",
        "rows_after",
        (zeroifnull("new.commit_count") - zeroifnull("old.commit_count")).alias(
            "commit_delta"
        ),
        (col("old.sleep") != col("new.sleep")).alias("sleep_changed"),
        when(action == "updated", col("weather_changed")).alias("weather_changed"),
    )


def _union_old_and_new(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return union_all(
        [
            before_df.withColumn("side", lit("old")),
            after_df.withColumn("side", lit("new")),
        ]
    )


def _replace_changed_rows(
    target_df: DataFrame, source_df: DataFrame, changes_df: DataFrame, keys: list[str]
) -> DataFrame:
    changes_df = changes_df.select(keys)
    return join_null_safe(target_df, changes_df, keys, "anti").unionByName(
        join_null_safe(source_df, changes_df, keys, "semi")
    )


def mart_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the snapshots and publish the resulting inserts, updates and deletes in the daily mart.

    The baseline is the mart built from the input tables, so a rerun detects and stores the same changes.
    Changes are stored with their old and new rows, and applied to the daily and weekly marts.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    staged_inputs = (
        stage(warehouse.input(f"raw_{feed.name}"), feed.name) for feed in _SOURCE_FEEDS
    )
    before_df = materialize(marts.daily_wellness_from_staging(*staged_inputs))
    parallel_map(spark, lambda feed: load_snapshot(warehouse, feed), _SOURCE_FEEDS)
    after_df = materialize(
        marts.daily_wellness_from_staging(
            *(read_staging(warehouse, feed.name) for feed in _SOURCE_FEEDS)
        )
    )
    changes_df = materialize(diff_daily_marts(before_df, after_df))
    warehouse.store(
        MART_CHANGES_TABLE,
        join_null_safe(
            _union_old_and_new(before_df, after_df), changes_df, SUBJECT_DAY_KEY
        ),
    )

    daily_df = publish_table(
        warehouse,
        DAILY_MART,
        _replace_changed_rows(before_df, after_df, changes_df, SUBJECT_DAY_KEY),
    )
    affected_weeks_df = changes_df.withColumn("week_start", week_start("day"))
    weekly_df = _replace_changed_rows(
        marts.weekly_summary(before_df),
        marts.weekly_summary(daily_df),
        affected_weeks_df,
        _SUBJECT_WEEK_KEY,
    )
    publish_table(warehouse, WEEKLY_MART, weekly_df)
    return changes_df
