"""Load pending run dates in order and track the source response of each subject's snapshot."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from dayweave.models.feeds import FEEDS, FETCH_FAILED, Feed
from dayweave.operators.rows import union_all
from dayweave.parallel import parallel_map
from dayweave.plans import ingest
from dayweave.sources.frames import create_empty_df
from dayweave.sources.warehouse import Warehouse

LINEAGE_TABLE = "audit.snapshot_lineage"

_LINEAGE_SCHEMA = """
    subject_id bigint, feed string, run_date date, status string, response_id bigint, fetched_at timestamp_ntz,
    staged_rows bigint, failed_nights int
"""


def _load_run_date(warehouse: Warehouse, night: date, feed: Feed) -> DataFrame:
    """Load one run date and return each listed subject's status, loaded response (if any) and row count."""
    responses_df = warehouse.input("api_responses")
    subjects_df = warehouse.input("subjects")
    latest_df = ingest.get_latest_valid_responses(
        feed,
        ingest.filter_by_run_dates(responses_df, [night]),
        subjects_df,
        ["subject_id", "run_date"],
    )
    ingest.replace_snapshots(warehouse, feed, latest_df)
    warehouse.table(f"raw.{feed.name}").free_own_writes()
    row_counts_df = (
        warehouse.raw(feed.name)
        .groupBy("subject_id")
        .agg(count("*").alias("staged_rows"))
    )
    return (
        ingest.compute_fetch_outcomes(
            feed, responses_df, latest_df, subjects_df, [night]
        )
        .select("subject_id", lit(feed.name).alias("feed"), "run_date", "status")
        .join(
            latest_df.select("subject_id", "response_id", "fetched_at"),
            "subject_id",
            "left",
        )
        .join(row_counts_df, "subject_id", "left")
    )


def carry_forward_lineage(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Carry forward the source of each snapshot that was not replaced, and count consecutive failed runs."""
    join_keys = ["subject_id", "feed"]
    consecutive_failures = when(
        col("status") == FETCH_FAILED, zeroifnull("earlier.failed_nights") + 1
    ).otherwise(0)
    return current_df.join(
        previous_df.select(*join_keys, struct("*").alias("earlier")), join_keys, "left"
    ).select(
        *join_keys,
        "run_date",
        "status",
        *(
            coalesce(name, f"earlier.{name}").alias(name)
            for name in ("response_id", "fetched_at")
        ),
        zeroifnull("staged_rows").alias("staged_rows"),
        consecutive_failures.alias("failed_nights"),
    )


def nightly_snapshot_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each pending run date in order, and record the source and staleness of every snapshot.

    A run date is complete once its rows are committed, and reloading it is idempotent, so the job is safe
    to interrupt. Each load cleans up the raw table version that this run wrote for the previous date.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    table = warehouse.table(LINEAGE_TABLE, "run_date")
    empty_df = create_empty_df(spark, _LINEAGE_SCHEMA)
    for run_date in ingest.list_fetch_dates(warehouse):
        last_completed = table.progress.get("last_night", "")
        if str(run_date) > last_completed:
            current_df = union_all(
                parallel_map(spark, partial(_load_run_date, warehouse, run_date), FEEDS)
            )
            table.append(
                carry_forward_lineage(
                    current_df,
                    table.read([last_completed]) if last_completed else empty_df,
                ),
                last_night=str(run_date),
            )
    return table.read() if table.exists() else empty_df
