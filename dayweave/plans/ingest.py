"""Ingest fetched API responses into the JSON landing zone and raw tables, and audit each load.

A raw table holds one snapshot per subject. A subject's latest valid response replaces its rows; a subject
whose fetches all failed keeps its existing rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    row_number,
    size,
    struct,
    to_date,
    when,
    xxhash64,
)

from dayweave import defaults
from dayweave.failures import DATA_ERRORS, summarize_error
from dayweave.functions.times import day_start, format_range_label
from dayweave.models import feeds
from dayweave.models.feeds import FEEDS, FETCH_FAILED, LOADED, SKIPPED_DISABLED, Feed
from dayweave.models.staging import MODELS, stage
from dayweave.operators.rows import with_pushdown_barrier, first_per_key, union_all
from dayweave.operators.sieve import BloomFilter
from dayweave.parallel import parallel_map
from dayweave.plans.raw_tables import replace_subjects
from dayweave.sources.formats import JSON_LINES
from dayweave.sources.frames import create_empty_df
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_AUDIT_TABLE = "audit.loads"

_RUN_KEY = ["subject_id", "run_date"]
# The search depth grows by this factor while all bodies checked for a subject are invalid.
_SEARCH_DEPTH_FACTOR = 8


@dataclass(frozen=True)
class LoadResult:
    """A loader's result. ``outcomes`` computes a row per subject and run date; see :func:`compute_fetch_outcomes`."""

    outcomes: Callable[[], DataFrame]
    row_count: int = 0
    date_range: str | None = None
    landing_path: str | None = None


def parse_response_bodies(
    feed: Feed, responses_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Add parsed ``records`` to ``selected_df``, null for invalid bodies. Other bodies are filtered at the scan."""
    id_hash = xxhash64("response_id")
    bodies_df, _ = BloomFilter.of(selected_df, id_hash).split(
        feed.answered(responses_df).select("response_id", "body"), id_hash
    )
    return selected_df.join(
        with_pushdown_barrier(bodies_df, records=feed.records_if_good).drop("body"),
        "response_id",
    )


def get_latest_valid_responses(
    feed: Feed, responses_df: DataFrame, subjects: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``fetched_at`` and ``records`` of the latest valid response per key, for configured subjects.

    Responses are ranked on metadata alone. The latest body is read first, and older ones only if all
    newer bodies are invalid.
    """
    rank = col("rank")
    recency_rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("fetched_at"), desc("response_id"))
    )
    configured_df = subjects.filter(feed.skip_status().isNull())
    metadata_df = feed.answered(responses_df).select(*keys, "response_id", "fetched_at")
    candidates_df = metadata_df.join(configured_df, "subject_id", "semi")
    result_dfs = []
    searched_depth = 0
    depth = 1
    while True:
        batch_df = candidates_df.withColumn("rank", recency_rank).filter(
            (rank > searched_depth) & (rank <= depth)
        )
        parsed_df = parse_response_bodies(feed, responses_df, batch_df)
        if searched_depth:
            latest_valid_or_oldest = [
                isnull("records"),
                when(isnull("records"), -rank).otherwise(rank),
            ]
            parsed_df = first_per_key(parsed_df, keys, latest_valid_or_oldest)
        result_dfs.append(materialize(parsed_df))
        unresolved_df = (
            result_dfs[-1].filter(isnull("records") & (rank == depth)).select(*keys)
        )
        if unresolved_df.isEmpty():
            return (
                union_all(result_dfs)
                .dropna(subset="records")
                .select(*keys, "response_id", "fetched_at", "records")
            )
        candidates_df = metadata_df.join(unresolved_df, list(keys), "semi")
        searched_depth = depth
        depth = depth * _SEARCH_DEPTH_FACTOR


def filter_by_run_dates(
    responses_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Keep responses fetched between the earliest and latest run dates, inclusive, and add ``run_date``."""
    if run_dates:
        start = day_start(lit(min(run_dates)))
        end = day_start(date_add(lit(max(run_dates)), 1))
        responses_df = responses_df.filter(
            (col("fetched_at") >= start) & (col("fetched_at") < end)
        )
    return responses_df.withColumn("run_date", to_date("fetched_at"))


def compute_fetch_outcomes(
    feed: Feed,
    responses_df: DataFrame,
    good: DataFrame,
    subjects: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return a ``status`` per subject and run date, with the loaded ``row_count`` or the fetch ``error``.

    ``good`` holds the latest valid response for each subject and run date.
    """
    grouped_attempts = feed.responses(
        filter_by_run_dates(responses_df, run_dates)
    ).groupBy(_RUN_KEY)
    errors_df = grouped_attempts.agg(
        max_by(feed.fetch_error(), struct("fetched_at", "response_id")).alias("error")
    )
    loaded_df = good.select(
        *_RUN_KEY,
        col("fetched_at").alias("snapshot_at"),
        size("records").alias("row_count"),
    )
    expected_df = subjects.withColumn(
        "run_date", explode(lit(list(run_dates)).cast("array<date>"))
    )
    status = coalesce(
        feed.skip_status(), when(isnull("row_count"), FETCH_FAILED).otherwise(LOADED)
    )
    return (
        expected_df.join(loaded_df, _RUN_KEY, "left")
        .join(errors_df, _RUN_KEY, "left")
        .select(
            *_RUN_KEY,
            "snapshot_at",
            status.alias("status"),
            when(status == FETCH_FAILED, coalesce("error", lit("no response"))).alias(
                "error"
            ),
            col("row_count").cast("bigint"),
        )
    )


def replace_snapshots(warehouse: Warehouse, feed: Feed, good: DataFrame) -> dict:
    """Write the responses in ``good`` to landing, replace their subjects' raw rows, and return a load report.

    ``loaded_at`` is set to the fetch time, so reloading the same responses is idempotent.
    """
    records_df = good.select(
        "subject_id", inline("records"), col("fetched_at").alias("loaded_at")
    )
    date_range = (
        format_range_label(F.min("day"), F.max("day"))
        if feed.window_days
        else lit(None)
    )
    observation = Observation()
    landing_table = warehouse.table(f"landing.{feed.name}", file_format=JSON_LINES)
    landing_table.replace(
        records_df.observe(
            observation, count("*").alias("row_count"), date_range.alias("date_range")
        )
    )

    report = {**observation.get, "landing_path": landing_table.location}
    disabled_subjects_df = warehouse.input("subjects").filter(
        feed.skip_status() == SKIPPED_DISABLED
    )
    replaced_subjects_df = good.select("subject_id").union(
        disabled_subjects_df.select("subject_id")
    )
    replace_subjects(
        warehouse, feed.name, replaced_subjects_df, records_df, last_load=report
    )
    log.info("Loaded %s: %s", feed.name, report)
    return report


def load_snapshot(
    warehouse: Warehouse, feed: Feed, run_date: date = defaults.RUN_TIME.date()
) -> LoadResult:
    """Load each subject's latest valid response, regardless of its fetch date.

    The outcomes cover only fetches on ``run_date``. Their ``snapshot_at`` is the fetch time of the
    loaded response, which can be earlier if that date's fetches failed.
    """
    responses_df = warehouse.input("api_responses")
    subjects_df = warehouse.input("subjects")
    latest_df = get_latest_valid_responses(
        feed, responses_df, subjects_df, ["subject_id"]
    ).withColumn("run_date", to_date("fetched_at"))

    def compute_outcomes() -> DataFrame:
        is_latest_run = latest_df.filter(col("run_date") > run_date).isEmpty()
        current_run_df = (
            latest_df
            if is_latest_run
            else get_latest_valid_responses(
                feed,
                filter_by_run_dates(responses_df, [run_date]),
                subjects_df,
                _RUN_KEY,
            )
        )
        outcomes_df = compute_fetch_outcomes(
            feed, responses_df, current_run_df, subjects_df, [run_date]
        ).drop("snapshot_at")
        return outcomes_df.join(
            latest_df.select("subject_id", col("fetched_at").alias("snapshot_at")),
            "subject_id",
            "left",
        )

    return LoadResult(compute_outcomes, **replace_snapshots(warehouse, feed, latest_df))


def load_run_dates(
    warehouse: Warehouse, feed: Feed, run_dates: Sequence[date]
) -> LoadResult:
    """Overwrite the landing partitions for ``run_dates`` with the records fetched on those dates."""
    responses_df = warehouse.input("api_responses")
    subjects_df = warehouse.input("subjects")
    latest_df = get_latest_valid_responses(
        feed, filter_by_run_dates(responses_df, run_dates), subjects_df, _RUN_KEY
    )
    landing_table = warehouse.table(
        f"landing.{feed.name}_by_night", "run_date", JSON_LINES
    )
    landing_table.replace_partitions(
        latest_df.select(*_RUN_KEY, inline("records")), run_dates
    )
    return LoadResult(
        lambda: compute_fetch_outcomes(
            feed, responses_df, latest_df, subjects_df, run_dates
        ),
        landing_path=landing_table.latest_write,
    )


def list_fetch_dates(warehouse: Warehouse) -> list[date]:
    """Return the sorted dates that have responses. They come from the fetcher's clock, one per day."""
    dates_df = warehouse.input("api_responses").select(to_date("fetched_at")).distinct()
    return sorted(row[0] for row in dates_df.dropna().collect())


def run_loaders(
    warehouse: Warehouse,
    loader: Callable[[Feed], LoadResult],
    run_dates: Sequence[date],
) -> DataFrame:
    """Run ``loader`` for all four feeds, then overwrite and return the audit rows for ``run_dates``.

    A failing feed is audited as failed for every subject that has it configured; the other feeds continue.
    """

    def load_and_audit(feed: Feed) -> DataFrame:
        try:
            return _build_audit_rows(feed, loader(feed))
        except DATA_ERRORS as exc:
            log.error("The %s load failed: %s", feed.name, summarize_error(exc))
            return _build_audit_rows(
                feed,
                _build_failed_load_result(
                    warehouse, feed, run_dates, summarize_error(exc)
                ),
            )

    audit_df = union_all(parallel_map(warehouse.spark, load_and_audit, FEEDS))
    return (
        warehouse.table(LOAD_AUDIT_TABLE, "run_date")
        .replace_partitions(audit_df, run_dates)
        .read(run_dates)
    )


def _build_failed_load_result(
    warehouse: Warehouse, feed: Feed, run_dates: Sequence[date], error: str
) -> LoadResult:
    empty_df = create_empty_df(
        warehouse.spark,
        INPUT_TABLES["api_responses"] + ", run_date date, records array<string>",
    )
    outcomes_df = compute_fetch_outcomes(
        feed, empty_df, empty_df, warehouse.input("subjects"), run_dates
    )
    return LoadResult(
        lambda: outcomes_df.withColumn(
            "error", when(col("status") == FETCH_FAILED, error)
        )
    )


def _build_audit_rows(feed: Feed, load_result: LoadResult) -> DataFrame:
    is_loaded = col("status") == LOADED
    requested_range = None
    if feed.window_days:
        requested_range = format_range_label(
            date_sub("run_date", feed.window_days - 1), col("run_date")
        )
    return load_result.outcomes().select(
        "subject_id",
        lit(feed.name).alias("feed"),
        "run_date",
        "status",
        "row_count",
        when(is_loaded, requested_range).cast("string").alias("date_range"),
        when(is_loaded, load_result.landing_path).cast("string").alias("landing_path"),
        "error",
        "snapshot_at",
    )


def _load_raw_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir, out_dir)
    load_snapshot(warehouse, feed)
    return warehouse.raw(feed.name)


def ingest_sleep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the sleep responses and return the raw sleep table with its measures parsed as numbers."""
    return stage(
        _load_raw_table(spark, data_dir, out_dir, feeds.SLEEP), "sleep"
    ).select(
        "subject_id",
        "id",
        "day",
        "total_sleep_duration",
        "rem_sleep_duration",
        "deep_sleep_duration",
        "light_sleep_duration",
        "efficiency",
        col("hr_lowest").alias("lowest_heart_rate"),
        col("hr_average").alias("average_heart_rate"),
        "readiness_score",
    )


def ingest_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the activity responses and return the raw activity table with its measures parsed as integers."""
    staged_df = stage(
        _load_raw_table(spark, data_dir, out_dir, feeds.ACTIVITY), "activity"
    )
    return staged_df.select(*MODELS["activity"].columns).withColumnRenamed(
        "activity_score", "score"
    )


def ingest_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each subject's current weather, or clear it if the feed is disabled, and return the raw table."""
    return stage(
        _load_raw_table(spark, data_dir, out_dir, feeds.WEATHER), "weather"
    ).select(
        "subject_id",
        col("dt_seconds").alias("dt"),
        col("temp_kelvin").alias("temp"),
        col("feels_like_kelvin").alias("feels_like"),
        "humidity",
        "pressure",
        "wind_speed",
        "clouds_all",
        "weather_main",
    )


def ingest_commits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the commits from fetched push events and return the raw commits table."""
    return _load_raw_table(spark, data_dir, out_dir, feeds.COMMITS).drop(
        "detail_json", "loaded_at"
    )


def nightly_load_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Write one run date's fetches to landing and return the load status per subject and feed.

    If ``run_date`` is omitted, every date with responses is loaded in one pass per feed. The audit
    table also holds the landing path, the error message and the fetch time of the loaded response.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    run_dates = [run_date] if run_date else list_fetch_dates(warehouse)
    audit_df = run_loaders(
        warehouse, lambda feed: load_run_dates(warehouse, feed, run_dates), run_dates
    )
    return audit_df.drop("landing_path", "error", "snapshot_at")
