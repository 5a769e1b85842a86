"""Backfill the commits table from the event archive and deduplicate commits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
)

from dayweave import defaults
from dayweave.functions.parsing import wall_time
from dayweave.functions.times import timestamp_ntz_literal
from dayweave.models.feeds import explode_archived_commits
from dayweave.models.staging import read_staging
from dayweave.operators.rows import first_per_key
from dayweave.plans.raw_tables import append_rows
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

_COMMIT_KEY = ["subject_id", "sha"]


def find_missing_commits(
    account_events_df: DataFrame, raw_commits_df: DataFrame
) -> DataFrame:
    """Return archived commits missing from a subject's raw rows, using the earliest event for each."""
    archived_df = explode_archived_commits(account_events_df).filter(isnotnull("sha"))
    timestamped_df = archived_df.withColumn(
        "committed_at", expr(wall_time("pushed_at"))
    )
    sort_columns = [
        "committed_at",
        "event_id",
        "message",
        "author_name",
        "author_email",
        "url",
    ]
    earliest_df = first_per_key(
        timestamped_df, _COMMIT_KEY, [asc_nulls_last(name) for name in sort_columns]
    )
    return earliest_df.join(
        raw_commits_df.select(_COMMIT_KEY).distinct(), _COMMIT_KEY, "anti"
    )


def deduplicate_commits(commits_df: DataFrame) -> DataFrame:
    """Return the earliest staged row per subject and SHA, with its occurrence count in ``copies``."""
    # Structs sort nulls first, so precede each value with an is-null flag to sort them last.
    sort_fields = [
        field
        for name in ("committed_at", "repo", "message")
        for field in (isnull(name).alias(f"lacks_{name}"), col(name))
    ]
    return (
        commits_df.filter(isnotnull("sha"))
        .groupBy(_COMMIT_KEY)
        .agg(F.min(struct(*sort_fields)).alias("first"), count("*").alias("copies"))
        .select(
            *_COMMIT_KEY, "first.repo", "first.message", "first.committed_at", "copies"
        )
    )


def flatten_push_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested account event archive into one row per pushed commit."""
    return explode_archived_commits(
        Warehouse(spark, data_dir, out_dir).input("account_events")
    ).drop("detail_json")


def commits_first_push(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each subject's commits by SHA, keeping the first push."""
    return deduplicate_commits(
        read_staging(Warehouse(spark, data_dir, out_dir), "commits")
    )


def commits_backfill_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Backfill the raw table with archived commits that the nightly fetches missed, and return them.

    Their ``loaded_at`` is set to ``run_time``, and the next incremental refresh picks them up.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    existing_df = warehouse.raw("commits")
    missing_df = materialize(
        find_missing_commits(warehouse.input("account_events"), existing_df)
    )
    append_rows(
        warehouse,
        "commits",
        missing_df.withColumn("loaded_at", timestamp_ntz_literal(run_time)).select(
            existing_df.columns
        ),
    )
    return missing_df.select(*_COMMIT_KEY, "event_id", "repo", "committed_at")
