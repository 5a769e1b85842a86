"""Data quality assertions that return the violating rows. An empty result means the check passed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from dayweave import defaults
from dayweave.functions.measures import NIGHT_SECONDS_BOUNDS, SCORE_BOUNDS, Bounds
from dayweave.functions.times import timestamp_ntz_literal
from dayweave.models import daily, marts
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.operators.rows import (
    with_pushdown_barrier,
    join_null_safe,
    repeat_rows,
    union_all,
)
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

# Per feed: the column that identifies a record in reports, and the columns that must not be null.
_REQUIRED_COLUMNS = {
    "sleep": ("id", ["id", "day"]),
    "activity": ("id", ["id", "day"]),
    "weather": ("dt_text", ["dt"]),
    "commits": ("sha", ["sha", "committed_at"]),
}
_UNIQUE_KEYS = {
    "sleep": "id",
    "activity": "id",
    "weather": "dt_seconds",
    "commits": "sha",
}


def label_failures(
    df: DataFrame, checks: dict[str, Column], label_column: str
) -> DataFrame:
    """Return each row once per matching failure condition, named in ``label_column``, using a single scan."""
    failure_labels = [when(condition, name) for name, condition in checks.items()]
    # Filter first to avoid computing the remaining columns for rows that pass.
    failing_df = df.filter(coalesce(*failure_labels).isNotNull())
    return failing_df.withColumn(label_column, explode(array(*failure_labels))).filter(
        isnotnull(label_column)
    )


def find_duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Return non-null values duplicated within a subject, with their count as ``n_records``."""
    counts = df.groupBy("subject_id", column).agg(count(column).alias("n_records"))
    return counts.filter(col("n_records") > 1)


def find_out_of_range_rows(df: DataFrame, column: str, bounds: Bounds) -> DataFrame:
    """Return rows where ``column`` is out of bounds, adding it as ``value``. Nulls are not violations."""
    return with_pushdown_barrier(df, value=col(column).cast("double")).filter(
        ~bounds.contain("value")
    )


def is_after(column: str, run_time: datetime) -> Column:
    return col(column) > timestamp_ntz_literal(run_time)


def find_continuity_violations(daily_counts: DataFrame) -> DataFrame:
    """Find date gaps and duplicate days, given each day's row count in ``copies``.

    Returns one row per gap, regardless of its length, and one per additional row for a day. Using
    pre-aggregated counts limits each subject's window partition to one row per day.
    """
    previous_day = lag("day").over(Window.partitionBy("subject_id").orderBy("day"))
    follows_gap = (datediff("day", "previous") > 1).cast("bigint")
    violations = array(
        struct(col("previous").alias("prev_day"), follows_gap.alias("times")),
        struct(col("day").alias("prev_day"), (col("copies") - 1).alias("times")),
    )
    return repeat_rows(
        daily_counts.withColumn("previous", previous_day).select(
            *SUBJECT_DAY_KEY, inline(violations)
        ),
        "times",
    )


def find_invalid_sleep_scores(sleep: DataFrame, weather: DataFrame) -> DataFrame:
    """Return daily mart rows with an out-of-range sleep score, computing only days with an out-of-range session."""
    candidate_days = materialize(
        sleep.filter(~SCORE_BOUNDS.contain("efficiency"))
        .select(SUBJECT_DAY_KEY)
        .distinct()
    )
    sessions = join_null_safe(sleep, candidate_days, SUBJECT_DAY_KEY, "semi")
    observation_counts = (
        weather.join(candidate_days, SUBJECT_DAY_KEY, "semi")
        .groupBy(SUBJECT_DAY_KEY)
        .agg(count("*").alias("copies"))
    )
    invalid_days = find_out_of_range_rows(
        daily.select_main_sleep(sessions), "sleep_score", SCORE_BOUNDS
    ).join(observation_counts, SUBJECT_DAY_KEY, "left")
    return repeat_rows(invalid_days.fillna(1, "copies"), "copies")


def null_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List staged rows with a missing or unparseable key, date or timestamp, once per null column."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def find_null_violations(
        feed: str, record_key: str, required_columns: list[str]
    ) -> DataFrame:
        checks = {column: isnull(column) for column in required_columns}
        return label_failures(
            read_staging(warehouse, feed), checks, "column_name"
        ).select(
            lit(feed).alias("feed"),
            "column_name",
            "subject_id",
            col(record_key).alias("record_key"),
            "loaded_at",
        )

    return union_all(
        find_null_violations(feed, *columns)
        for feed, columns in _REQUIRED_COLUMNS.items()
    )


def duplicate_key_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List duplicate record keys per subject in each staging table."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return union_all(
        find_duplicate_keys(read_staging(warehouse, feed), key).select(
            lit(feed).alias("feed"),
            "subject_id",
            col(key).cast("string").alias("record_key"),
            "n_records",
        )
        for feed, key in _UNIQUE_KEYS.items()
    )


def range_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List sleep sessions under an hour or over a day, and activity and daily sleep scores outside 0 to 100."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    sleep = read_staging(warehouse, "sleep")
    violations = {
        "sleep_duration": find_out_of_range_rows(
            sleep, "total_sleep_duration", NIGHT_SECONDS_BOUNDS
        ),
        "activity_score": find_out_of_range_rows(
            read_staging(warehouse, "activity"), "activity_score", SCORE_BOUNDS
        ),
        "sleep_score": find_invalid_sleep_scores(
            sleep, read_staging(warehouse, "weather")
        ),
    }
    labelled_df = union_all(
        df.withColumn("test", lit(test)) for test, df in violations.items()
    )
    return labelled_df.select("test", "subject_id", "id", "day", "value")


def date_spine_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find date gaps and days duplicated by the weather join in each subject's daily mart."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return find_continuity_violations(
        marts.count_mart_rows_per_day(
            read_staging(warehouse, "sleep"), read_staging(warehouse, "weather")
        )
    )


def future_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """List commits timestamped after the run time, which suggests clock skew or an incorrect time zone."""
    commits = read_staging(Warehouse(spark, data_dir, out_dir), "commits")
    return commits.filter(is_after("committed_at", run_time)).select(
        "subject_id", "sha", "repo", "committed_at"
    )
