"""Audit reports for failed API fetches and for commits that the daily mart drops or double-counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from dayweave.models import marts
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.feeds import FEEDS
from dayweave.models.staging import read_staging
from dayweave.operators.rows import with_pushdown_barrier
from dayweave.sources.warehouse import Warehouse

_TOO_MANY_REQUESTS = 429


def summarize_fetch_health(responses: DataFrame) -> DataFrame:
    """Count attempts by outcome, and subjects whose fetches partly or fully failed, per feed and fetch date."""
    has_good_body = coalesce(
        *(when(col("feed") == feed.name, feed.has_good_body()) for feed in FEEDS)
    )
    known_feed_responses = responses.filter(
        col("feed").isin([feed.name for feed in FEEDS])
    )
    status = col("http_status")
    outcomes = {
        "good": col("is_good"),
        "timed_out": status.isNull(),
        "rate_limited": status == _TOO_MANY_REQUESTS,
        "refused": (status >= 400) & (status != _TOO_MANY_REQUESTS),
        "garbled": (status < 400) & ~col("is_good"),
    }
    subject_counts = (
        with_pushdown_barrier(
            known_feed_responses,
            is_good=when(status < 400, has_good_body).otherwise(False),
        )
        .groupBy("feed", to_date("fetched_at").alias("fetch_date"), "subject_id")
        .agg(
            count("*").alias("attempts"),
            *(count_if(condition).alias(name) for name, condition in outcomes.items()),
        )
    )
    return subject_counts.groupBy("feed", "fetch_date").agg(
        *(F.sum(name).alias(name) for name in ("attempts", *outcomes)),
        count("*").alias("subjects"),
        count_if(col("good").between(1, col("attempts") - 1)).alias(
            "subjects_partly_served"
        ),
        count_if(col("good") == 0).alias("subjects_unserved"),
    )


def reconcile_commit_counts(
    sleep: DataFrame, weather: DataFrame, commits: DataFrame
) -> DataFrame:
    """Reconcile counts per subject: ``raw_commits - undated - without_sleep + recounted = mart_commits``."""
    commit_counts = commits.groupBy(SUBJECT_DAY_KEY).agg(count("*").alias("commits"))
    daily_counts = commit_counts.join(
        marts.count_mart_rows_per_day(sleep, weather), SUBJECT_DAY_KEY, "left"
    ).fillna(0, "copies")

    def sum_weighted_commits(weight: Column) -> Column:
        return F.sum(col("commits") * weight.cast("bigint"))

    return daily_counts.groupBy("subject_id").agg(
        F.sum("commits").alias("raw_commits"),
        sum_weighted_commits(isnull("day")).alias("undated"),
        sum_weighted_commits(isnotnull("day") & (col("copies") == 0)).alias(
            "without_sleep"
        ),
        sum_weighted_commits(greatest(col("copies") - 1, lit(0))).alias("recounted"),
        sum_weighted_commits(col("copies")).alias("mart_commits"),
    )


def fetch_reliability(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report fetch outcomes per API and date, to distinguish rate limits and outages from malformed responses."""
    return summarize_fetch_health(
        Warehouse(spark, data_dir, out_dir).input("api_responses")
    )


def commit_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the marts' commit totals with the raw table.

    The daily mart drops commits with no parseable timestamp and commits on days without sleep data. The
    weather join also fans out, so a day's commits are counted again for each additional observation.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return reconcile_commit_counts(
        *(read_staging(warehouse, feed) for feed in ("sleep", "weather", "commits"))
    )
