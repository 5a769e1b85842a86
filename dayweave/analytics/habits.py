"""Coding times, weekday patterns and streaks, and how they relate to sleep and activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sqrt,
    to_date,
    try_divide,
    unix_date,
    var_samp,
    when,
    zeroifnull,
)

from dayweave.functions.statistics import has_variation
from dayweave.functions.times import iso_weekday
from dayweave.models import daily
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import read_staging
from dayweave.operators.rows import with_pushdown_barrier
from dayweave.sources.warehouse import Warehouse

# Late-night coding spans midnight, from the start hour (inclusive) to the end hour (exclusive).
LATE_NIGHT_START_HOUR = 22
LATE_NIGHT_END_HOUR = 4


def build_coding_heatmap(commits: DataFrame) -> DataFrame:
    """Compute each subject's commit count, active days and share of commits by weekday and hour."""
    timestamped_commits = with_pushdown_barrier(
        commits, time=col("committed_at")
    ).filter(isnotnull("time"))
    hourly_counts = timestamped_commits.groupBy(
        "subject_id", to_date("time").alias("date"), F.hour("time").alias("hour")
    ).count()
    heatmap = hourly_counts.groupBy(
        "subject_id", iso_weekday("date").alias("weekday"), "hour"
    ).agg(F.sum("count").alias("commits"), count("*").alias("active_days"))
    return heatmap.withColumn(
        "share",
        col("commits") / F.sum("commits").over(Window.partitionBy("subject_id")),
    )


def build_weekday_profiles(
    nights: DataFrame, steps: DataFrame, commit_counts: DataFrame
) -> DataFrame:
    """Compute mean sleep, steps and commits per subject and weekday, over the days present in ``nights``."""
    daily_df = nights.join(steps, SUBJECT_DAY_KEY, "left").join(
        commit_counts, SUBJECT_DAY_KEY, "left"
    )
    profiles = daily_df.groupBy("subject_id", iso_weekday("day").alias("weekday")).agg(
        count("*").alias("nights"),
        avg("sleep_hours").alias("avg_sleep_hours"),
        avg("steps").alias("avg_steps"),
        avg(zeroifnull("commit_count")).alias("avg_commits"),
    )
    subject_window = Window.partitionBy("subject_id")
    baseline_hours = F.sum(col("avg_sleep_hours") * col("nights")).over(
        subject_window
    ) / F.sum("nights").over(subject_window)
    sleep_ratio = (col("avg_sleep_hours") / baseline_hours).alias("sleep_ratio")
    return profiles.select(
        "subject_id",
        "weekday",
        "nights",
        "avg_sleep_hours",
        sleep_ratio,
        "avg_steps",
        "avg_commits",
    )


def late_nights(commits: DataFrame) -> DataFrame:
    """Return the distinct nights with late commits, keyed by subject and wake-up date."""
    hour = F.hour("committed_at")
    push_date = to_date("committed_at")
    wake_date = when(hour >= LATE_NIGHT_START_HOUR, date_add(push_date, 1)).when(
        hour < LATE_NIGHT_END_HOUR, push_date
    )
    dated_commits = with_pushdown_barrier(
        commits.select("subject_id", "committed_at"), day=wake_date
    )
    return dated_commits.select(SUBJECT_DAY_KEY).dropna().distinct()


def compare_sleep_after_late_coding(nights: DataFrame, commits: DataFrame) -> DataFrame:
    """Run Welch's t-test on sleep hours after late coding vs. other nights, for subjects with at least two of each."""
    labelled_nights = nights.join(
        late_nights(commits).withColumn("is_late", lit(True)), SUBJECT_DAY_KEY, "left"
    )
    late_hours = when(col("is_late"), col("sleep_hours"))
    other_hours = when(isnull("is_late"), col("sleep_hours"))

    def squared_standard_error(sample: Column) -> Column:
        return try_divide(var_samp(sample), count(sample))

    t_stat = try_divide(
        avg(late_hours) - avg(other_hours),
        sqrt(squared_standard_error(late_hours) + squared_standard_error(other_hours)),
    )
    comparison_df = labelled_nights.groupBy("subject_id").agg(
        count(late_hours).alias("late_nights"),
        count(other_hours).alias("other_nights"),
        avg(late_hours).alias("late_hours"),
        avg(other_hours).alias("other_hours"),
        when(has_variation(late_hours) | has_variation(other_hours), t_stat).alias(
            "t_stat"
        ),
    )
    return comparison_df.filter(least("late_nights", "other_nights") >= 2)


def find_coding_streaks(commit_counts: DataFrame, readiness: DataFrame) -> DataFrame:
    """Find streaks of consecutive coding days, with each streak's mean readiness and subsequent rest days."""
    subject_window = Window.partitionBy("subject_id").orderBy("day")
    daily_df = commit_counts.join(readiness, SUBJECT_DAY_KEY, "left").withColumns(
        {
            # Gaps and islands: date minus row number is constant across consecutive days.
            "streak": unix_date("day") - row_number().over(subject_window),
            "next_day": lead("day").over(subject_window),
        }
    )
    streaks = daily_df.groupBy("subject_id", "streak").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").cast("int").alias("days"),
        F.sum("commit_count").alias("commits"),
        max_by(datediff("next_day", "day") - 1, "day").alias("rest_days"),
        avg("readiness").alias("avg_readiness"),
    )
    return streaks.drop("streak")


def commit_weekday_hour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a heatmap of each subject's commits by weekday and hour."""
    return build_coding_heatmap(
        read_staging(Warehouse(spark, data_dir, out_dir), "commits")
    )


def weekday_habits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each subject's mean sleep, steps and commits by weekday."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return build_weekday_profiles(
        daily.nights(read_staging(warehouse, "sleep")),
        daily.steps(read_staging(warehouse, "activity")),
        daily.commit_counts(read_staging(warehouse, "commits")),
    )


def late_coding_sleep_effect(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each subject's sleep after pushing between 22:00 and 04:00 with their other nights."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    return compare_sleep_after_late_coding(
        daily.nights(read_staging(warehouse, "sleep")),
        read_staging(warehouse, "commits"),
    )


def work_rest_streaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report coding streaks, the mean readiness during each and the rest days that follow."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    commit_counts = daily.commit_counts(read_staging(warehouse, "commits"))
    return find_coding_streaks(
        commit_counts, daily.readiness(read_staging(warehouse, "sleep"))
    )
