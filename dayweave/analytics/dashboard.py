"""Queries for the five dashboard pages. The results can be rendered with any charting tool."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    spark_partition_id,
    when,
)

from dayweave.functions.json_text import classify_json, parse
from dayweave.functions.measures import hours
from dayweave.functions.parsing import strict_wall_time
from dayweave.functions.times import day_start, week_start
from dayweave.models.staging import read_staging
from dayweave.operators.rows import first_per_key
from dayweave.plans.build import DAILY_MART, WEEKLY_MART
from dayweave.sources.frames import create_empty_df
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ColumnCandidates = Mapping[str, Sequence[str]]

# Candidate source columns for each role (a field that a page plots), in order of preference.
DAILY_COLUMN_CANDIDATES = {
    "day": ("day", "date", "ds", "timestamp"),
    "efficiency": ("efficiency", "sleep_efficiency"),
    "readiness_score": ("readiness_score", "readiness", "score"),
    "average_heart_rate": ("average_heart_rate", "avg_heart_rate", "hr", "hr_average"),
}
WEEKLY_COLUMN_CANDIDATES = {
    "week_start": ("week_start", "week", "week_date"),
    "avg_sleep_hours": ("avg_sleep_duration", "avg_sleep_hours"),
    "avg_efficiency": ("avg_efficiency", "sleep_efficiency"),
}
COMMIT_COLUMN_CANDIDATES = {
    "time": (
        "commit_date",
        "committed_date",
        "authored_date",
        "date",
        "timestamp",
        "created_at",
        "committed_at",
    ),
}
_COLUMNS_IN_SECONDS = {"avg_sleep_duration"}

_VITALS = ["efficiency", "readiness_score", "average_heart_rate"]


class MissingColumnsError(LookupError):
    """Raised when a table has no candidate column for one or more required roles."""

    def __init__(self, roles: Sequence[str]) -> None:
        super().__init__(f"no column for {', '.join(roles)}")
        self.roles = list(roles)


def resolve_columns(df: DataFrame, candidates: ColumnCandidates) -> DataFrame:
    """Select ``subject_id`` and each role's first matching column, aliased to the role. Convert seconds to hours."""
    available_cols = set(df.columns)
    source_cols = {
        role: next((name for name in names if name in available_cols), None)
        for role, names in candidates.items()
    }
    if missing_roles := [role for role, name in source_cols.items() if name is None]:
        raise MissingColumnsError(missing_roles)
    exprs = {
        role: hours(col(name)) if name in _COLUMNS_IN_SECONDS else col(name)
        for role, name in source_cols.items()
    }
    return df.select("subject_id", *(expr.alias(role) for role, expr in exprs.items()))


def load_page_from_mart(
    warehouse: Warehouse, mart: str, candidates: ColumnCandidates
) -> DataFrame | None:
    """Load a page's columns from a mart. Return None if the mart is missing, empty or lacks a required column."""
    mart_df = warehouse.table(mart).read() if warehouse.has(mart) else None
    if mart_df is None or mart_df.isEmpty():
        log.info("%s is missing or empty, so the raw table serves the page", mart)
        return None
    try:
        return resolve_columns(mart_df, candidates)
    except MissingColumnsError as exc:
        log.warning("%s has %s, so the raw table serves the page", mart, exc)
        return None


def sort_time_series(df: DataFrame, time_col: str) -> DataFrame:
    """Sort by subject and time, null times last. Tiebreakers let heavily duplicated rows split across partitions."""
    other_cols = [name for name in df.columns if name not in ("subject_id", time_col)]
    return df.orderBy(
        "subject_id", asc_nulls_last(time_col), *other_cols, spark_partition_id()
    )


def compute_weekly_sleep_means(sleep: DataFrame) -> DataFrame:
    """Compute weekly means over all sessions, including naps. The weekly mart uses only main sleep sessions."""
    return sleep.groupBy("subject_id", week_start("day").alias("week_start")).agg(
        avg("total_sleep_duration").alias("avg_sleep_duration"),
        avg("efficiency").alias("avg_efficiency"),
    )


def count_commits_by_day(commits: DataFrame, timestamp: Column) -> DataFrame:
    """Count commit rows per subject and day. Rows with a null timestamp are grouped under a null day."""
    return commits.groupBy("subject_id", day_start(timestamp).alias("day")).agg(
        count("*").alias("commits")
    )


def build_commit_histogram(commits: DataFrame) -> DataFrame:
    """Apply :func:`count_commits_by_day` to the first matching time column, or return no rows if there is none."""
    try:
        commit_times = resolve_columns(commits, COMMIT_COLUMN_CANDIDATES)
    except MissingColumnsError as exc:
        log.warning("No commit data to show: %s", exc)
        return create_empty_df(
            commits.sparkSession, "subject_id bigint, day timestamp_ntz, commits bigint"
        )
    return sort_time_series(
        count_commits_by_day(commit_times, col("time").cast("timestamp_ntz")), "day"
    )


def dashboard_daily_vitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each session's efficiency, readiness and heart rate in long format for the daily page."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    vitals = load_page_from_mart(warehouse, DAILY_MART, DAILY_COLUMN_CANDIDATES)
    if vitals is None:
        vitals = resolve_columns(
            read_staging(warehouse, "sleep"), DAILY_COLUMN_CANDIDATES
        )
    # Unpivoting preserves row order, so sorting first shuffles a third as many rows.
    return sort_time_series(vitals, "day").unpivot(
        ["subject_id", "day"], _VITALS, "metric", "value"
    )


def latest_vitals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the daily page's three headline metrics, all from each subject's latest session."""
    sleep = read_staging(
        Warehouse(spark, data_dir, out_dir), "sleep"
    ).withColumnRenamed("hr_average", _VITALS[2])
    newest_first = [
        desc_nulls_last(name) for name in ("day", "id", "loaded_at", *_VITALS)
    ]
    latest_sessions = first_per_key(sleep, ["subject_id"], newest_first)
    return latest_sessions.filter(isnotnull("day")).select(
        "subject_id", "day", *_VITALS
    )


def dashboard_weekly_sleep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return mean sleep hours and efficiency in long format for the weekly page."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    weekly_df = load_page_from_mart(warehouse, WEEKLY_MART, WEEKLY_COLUMN_CANDIDATES)
    if weekly_df is None:
        weekly_df = resolve_columns(
            compute_weekly_sleep_means(read_staging(warehouse, "sleep")),
            WEEKLY_COLUMN_CANDIDATES,
        )
    metrics = ["avg_sleep_hours", "avg_efficiency"]
    return sort_time_series(weekly_df, "week_start").unpivot(
        ["subject_id", "week_start"], metrics, "metric", "value"
    )


def dashboard_sleep_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each session's deep, REM and light hours, with total hours and heart rate, for the sleep page."""
    sessions = read_staging(Warehouse(spark, data_dir, out_dir), "sleep").select(
        "subject_id",
        "day",
        col("hr_average").alias("average_heart_rate"),
        *(
            hours(col(f"{stage}_sleep_duration")).alias(f"{stage}_sleep_hours")
            for stage in ("total", "deep", "rem", "light")
        ),
    )
    session_cols = ["total_sleep_hours", "average_heart_rate"]
    stages = sort_time_series(sessions, "day").unpivot(
        ["subject_id", "day", *session_cols], None, "stage", "hours"
    )
    return stages.select("subject_id", "day", "stage", "hours", *session_cols)


def dashboard_commit_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return commit counts per subject and push date for the coding page."""
    return build_commit_histogram(
        read_staging(Warehouse(spark, data_dir, out_dir), "commits")
    )


def commit_histogram_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count commits per subject and day, using the committer date in each commit's JSON payload.

    Commits with an invalid payload or no committer date are grouped under a null day. A date that is
    present but cannot be parsed fails the job.
    """
    payload = col("detail_json")
    committer = parse(payload, "commit struct<committer: struct<date: string>>")[
        "commit"
    ]["committer"]
    date_text = when(classify_json(payload) == "object", committer["date"])
    commits = (
        Warehouse(spark, data_dir, out_dir)
        .raw("commits")
        .withColumn("committer_date", date_text)
    )
    return count_commits_by_day(commits, F.expr(strict_wall_time("committer_date")))


def dashboard_sleep_scatter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each session's sleep hours, efficiency and heart rate for the correlations page."""
    return read_staging(Warehouse(spark, data_dir, out_dir), "sleep").select(
        "subject_id",
        hours(col("total_sleep_duration")).alias("sleep_hours"),
        "efficiency",
        col("hr_average").alias("average_heart_rate"),
    )
