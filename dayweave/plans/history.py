"""History tables for records that the sources resend, often with revised values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from dayweave.models import feeds
from dayweave.models.staging import stage, read_staging
from dayweave.operators.rows import first_per_key
from dayweave.operators.upsert import replace_rows
from dayweave.sources.scratch import materialize
from dayweave.sources.table import Table
from dayweave.sources.warehouse import Warehouse

SLEEP_HISTORY_TABLE = "history.sleep"
SLEEP_QUARANTINE_TABLE = "history.sleep_without_id"

_RECORD_KEY = ["subject_id", "id"]


def _version_precedence() -> Column:
    """Return the sort key for versions of a sleep session. The current version sorts highest.

    Fields after ``loaded_at`` are tiebreakers that make the result independent of arrival order.
    """
    return struct(
        "loaded_at",
        "total_sleep_duration",
        "efficiency",
        "day",
        "rem_sleep_duration",
        "deep_sleep_duration",
        "light_sleep_duration",
        "hr_lowest",
        "hr_average",
        "readiness_score",
    )


def _summary_struct() -> Column:
    return struct("day", "total_sleep_duration", "efficiency")


def get_latest_versions(sleep_df: DataFrame) -> DataFrame:
    """Return the latest staged version of each sleep session with a non-null id."""
    return first_per_key(
        sleep_df.filter(isnotnull("id")), _RECORD_KEY, [_version_precedence().desc()]
    )


def merge_sleep_versions(history_table: Table, versions_df: DataFrame) -> None:
    """Upsert versions newer than the stored ones, rewriting only the affected day partitions.

    A revision can move a session to another day, so both its old and new partitions are rewritten.
    """
    stored_df = history_table.read().select(
        *_RECORD_KEY, _version_precedence().alias("stored")
    )
    incoming_df = get_latest_versions(versions_df).join(stored_df, _RECORD_KEY, "left")
    upserts_df = materialize(
        incoming_df.filter(isnull("stored") | (_version_precedence() > col("stored")))
    )
    stale_df = upserts_df.filter(isnotnull("stored")).select(*_RECORD_KEY, "stored.day")
    replace_rows(history_table, stale_df, upserts_df.drop("stored"), _RECORD_KEY)


def _quarantine_missing_ids(table: Table, versions_df: DataFrame) -> None:
    missing_id_df = versions_df.filter(isnull("id"))
    table.append(
        missing_id_df.exceptAll(table.read()) if table.exists() else missing_id_df
    )


def sleep_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge overlapping sleep fetches into a history table with one current row per session.

    Every run merges the raw table and all valid responses. ``action`` compares a session with its latest
    raw row: ``inserted`` if there is none, ``updated`` if its day, duration or efficiency differs.
    Versions without an id cannot be matched and go to a quarantine table.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    history_table = warehouse.table(SLEEP_HISTORY_TABLE, "day")
    quarantine_table = warehouse.table(SLEEP_QUARANTINE_TABLE)
    responses_df = feeds.SLEEP.good_responses(warehouse.input("api_responses"))
    records_df = responses_df.select(
        "subject_id",
        inline(feeds.SLEEP.records()),
        col("fetched_at").alias("loaded_at"),
    )
    raw_df = read_staging(warehouse, "sleep")
    fetched_df = materialize(stage(records_df, "sleep"))
    for versions_df in (raw_df, fetched_df):
        _quarantine_missing_ids(quarantine_table, versions_df)
    if history_table.exists():
        merge_sleep_versions(history_table, raw_df.unionByName(fetched_df))
    else:
        history_table.replace(get_latest_versions(raw_df.unionByName(fetched_df)))

    latest_raw_df = get_latest_versions(raw_df).select(
        *_RECORD_KEY, _summary_struct().alias("raw_headline")
    )
    action = when(isnull("raw_headline"), "inserted").when(
        col("raw_headline") != _summary_struct(), "updated"
    )
    return (
        history_table.read()
        .join(latest_raw_df, _RECORD_KEY, "left")
        .select(
            *_RECORD_KEY,
            "day",
            "total_sleep_duration",
            "efficiency",
            col("loaded_at").alias("updated_at"),
            action.otherwise("unchanged").alias("action"),
        )
    )


def build_revision_history(activity_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of activity records, with a version per change in steps or score.

    Each record is first reduced to one state per load, so the number of loads bounds its window partition.
    """
    states_df = (
        activity_df.filter(isnotnull("id"))
        .groupBy(*_RECORD_KEY, "loaded_at")
        .agg(F.max(struct("steps", "activity_score")).alias("state"))
    )
    record_window = Window.partitionBy(_RECORD_KEY).orderBy("loaded_at")
    is_change = ~col("state").eqNullSafe(lag("state").over(record_window))
    return (
        states_df.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            *_RECORD_KEY,
            row_number().over(record_window).alias("version"),
            "state.*",
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(record_window).alias("valid_to"),
        )
    )


def activity_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store every revision of the activity records for point-in-time audits of past reports."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return warehouse.store(
        "history.activity_revisions",
        build_revision_history(read_staging(warehouse, "activity")),
    )
