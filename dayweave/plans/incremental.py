"""Marts that are refreshed incrementally from newly loaded rows.

A row in a new input file affects one (subject, period) key, regardless of its arrival time or load timestamp.
A load that replaces a subject's rows affects all of that subject's periods. A refresh recomputes only the
affected keys and rewrites only their partitions. Each feed's checkpoint is committed atomically with the
rows, so an interrupted refresh has no effect and is safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from dayweave import defaults
from dayweave.functions.ranges import (
    any_of,
    compute_covering_ranges,
    build_numeric_text_prefilter,
)
from dayweave.functions.times import (
    EPOCH,
    MICROSECOND,
    timestamp_ntz_literal,
    week_start,
)
from dayweave.models import marts
from dayweave.models.daily import SUBJECT_DAY_KEY
from dayweave.models.staging import stage
from dayweave.operators.rows import join_null_safe, union_all
from dayweave.plans.raw_tables import RawTableChanges, get_changes_between, position
from dayweave.sources.scratch import materialize
from dayweave.sources.table import PartitionValue, Table
from dayweave.sources.warehouse import Warehouse

_SOURCE_FEEDS = ("sleep", "weather", "commits")
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class IncrementalMart:
    """A mart partitioned by ``period``, in which each subject's period depends only on its own days."""

    name: str
    period: str
    period_days: int
    period_of: Callable[[str], Column]
    compute: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]

    @property
    def keys(self) -> list[str]:
        return ["subject_id", self.period]

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, self.period)

    def build(self, warehouse: Warehouse, loaded_before: datetime) -> None:
        """Build the mart from rows loaded before ``loaded_before``, leaving the rest for the next refresh."""
        positions = {feed: position(warehouse, feed).saved() for feed in _SOURCE_FEEDS}
        is_before_cutoff = col("loaded_at") < timestamp_ntz_literal(loaded_before)
        mart_df = self.compute(
            *(
                stage(warehouse.raw(feed).filter(is_before_cutoff), feed)
                for feed in _SOURCE_FEEDS
            )
        )
        watermark = (loaded_before - MICROSECOND).isoformat()
        self.table(warehouse).replace(
            mart_df, consumed=positions, loaded_through=watermark, has_backlog=True
        )

    def refresh(self, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
        """Apply changes since the checkpoint. Return the recomputed rows and their partitions' previous contents."""
        table = self.table(warehouse)
        checkpoint = table.progress
        positions = {feed: position(warehouse, feed) for feed in _SOURCE_FEEDS}
        watermark = datetime.fromisoformat(checkpoint["loaded_through"])
        changes = {
            feed: get_changes_between(
                warehouse, feed, checkpoint["consumed"][feed], positions[feed]
            )
            for feed in _SOURCE_FEEDS
        }
        affected_keys_df = materialize(
            self._touched(
                warehouse, changes, watermark if checkpoint["has_backlog"] else None
            )
        )
        latest_load_by_period = dict(
            affected_keys_df.groupBy(self.period).agg(F.max("loaded_at")).collect()
        )
        periods = list(latest_load_by_period)

        sleep_df, weather_df, commits_df = (
            join_null_safe(
                self.source(warehouse, feed, periods),
                affected_keys_df,
                self.keys,
                "semi",
            )
            for feed in _SOURCE_FEEDS
        )
        # Materialize the weather rows because the join scans them more than once to detect skewed days.
        weather_df = materialize(
            weather_df.select(*SUBJECT_DAY_KEY, *marts.WEATHER_COLUMNS)
        )
        before_df = table.read(periods)
        recomputed_df = materialize(self.compute(sleep_df, weather_df, commits_df))
        new_checkpoint = {
            "consumed": {feed: positions[feed].saved() for feed in _SOURCE_FEEDS},
            "loaded_through": max(
                [watermark, *filter(None, latest_load_by_period.values())]
            ).isoformat(),
            "has_backlog": False,
        }
        if new_checkpoint != checkpoint:
            merged_df = join_null_safe(
                before_df, affected_keys_df, self.keys, "anti"
            ).unionByName(recomputed_df)
            table.replace_partitions(merged_df, periods, **new_checkpoint)
        return recomputed_df, before_df

    def source(
        self, warehouse: Warehouse, feed: str, periods: list[PartitionValue]
    ) -> DataFrame:
        """Return a feed's staged rows for ``periods``, prefiltering the raw strings to enable data skipping."""
        day_ordinals = (
            start.toordinal() + offset
            for start in periods
            if start
            for offset in range(self.period_days)
        )
        range_filters = [
            _date_range_prefilter(feed, first, last)
            for first, last in compute_covering_ranges(day_ordinals, most=4)
        ]
        null_day_filters = (
            [isnull("day")] if feed == "sleep" and None in periods else []
        )
        return self._staged(
            warehouse.raw(feed).filter(any_of(range_filters + null_day_filters)), feed
        ).filter(self._is_one_of(periods))

    def _staged(self, raw_df: DataFrame, feed: str) -> DataFrame:
        return stage(raw_df, feed).withColumn(self.period, self.period_of("day"))

    def _touched(
        self,
        warehouse: Warehouse,
        changes: dict[str, RawTableChanges],
        backlog_after: datetime | None,
    ) -> DataFrame:
        """Return the keys to recompute, each with the latest ``loaded_at`` of the rows that affect it."""

        def extract_keys(raw_df: DataFrame, feed: str) -> DataFrame:
            keys_df = self._staged(raw_df, feed).select(*self.keys, "loaded_at")
            # Only sleep can affect the null period: rows from other feeds are ignored without a date.
            return keys_df if feed == "sleep" else keys_df.dropna(subset=self.period)

        # Mart rows exist only for keys that have sleep data now, or had it when the rows were written.
        all_keys_df = union_all(
            [
                extract_keys(warehouse.raw("sleep"), "sleep"),
                self.table(warehouse).read().select(self.keys),
            ]
        )
        affected_dfs = [
            all_keys_df.filter(
                lit(any(change.rewritten for change in changes.values()))
            )
        ]
        affected_dfs += [
            extract_keys(change.rows, feed)
            for feed, change in changes.items()
            if change.rows is not None
        ]
        reloaded_subject_dfs = [
            change.subjects
            for change in changes.values()
            if change.subjects is not None
        ]
        if reloaded_subject_dfs:
            affected_dfs.append(
                all_keys_df.join(union_all(reloaded_subject_dfs), "subject_id", "semi")
            )
        if backlog_after:
            is_backlog = col("loaded_at") > timestamp_ntz_literal(backlog_after)
            affected_dfs += [
                extract_keys(warehouse.raw(feed).filter(is_backlog), feed)
                for feed in _SOURCE_FEEDS
            ]
        return (
            union_all(affected_dfs)
            .groupBy(self.keys)
            .agg(F.max("loaded_at").alias("loaded_at"))
        )

    def _is_one_of(self, periods: list[PartitionValue]) -> Column:
        period = col(self.period)
        return when(period.isNull(), None in periods).otherwise(period.isin(periods))


def _date_range_prefilter(feed: str, first_ordinal: int, last_ordinal: int) -> Column:
    """Build a raw table predicate matching a superset of the rows in an inclusive range of date ordinals."""
    if feed == "weather":
        start, end = (
            (ordinal - EPOCH.toordinal()) * _SECONDS_PER_DAY
            for ordinal in (first_ordinal, last_ordinal + 1)
        )
        return build_numeric_text_prefilter(col("dt"), start - 1, end)
    # These strings start with an ISO date, so they sort by date.
    date_string = col("day" if feed == "sleep" else "pushed_at")
    return date_string.between(
        str(date.fromordinal(first_ordinal)),
        f"{date.fromordinal(min(last_ordinal, date.max.toordinal()))}~",
    )


def _build_weekly_rows(
    sleep: DataFrame, weather: DataFrame, commits: DataFrame
) -> DataFrame:
    return marts.weekly_summary(
        marts.daily_wellness_from_staging(sleep, weather, commits)
    )


DAILY = IncrementalMart(
    "marts.daily_wellness_by_day", "day", 1, col, marts.daily_wellness_from_staging
)
WEEKLY = IncrementalMart(
    "marts.weekly_summary_by_week", "week_start", 7, week_start, _build_weekly_rows
)


def _refresh_mart(
    mart: IncrementalMart, warehouse: Warehouse, first_load: datetime
) -> tuple[DataFrame, DataFrame]:
    if not mart.table(warehouse).exists():
        mart.build(warehouse, loaded_before=first_load)
    return mart.refresh(warehouse)


def daily_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load: datetime = defaults.FIRST_INCREMENTAL_LOAD,
) -> DataFrame:
    """Refresh the day-partitioned daily mart and return the rows that were inserted or updated.

    If the mart does not exist yet, it is first built from the rows loaded before ``first_load``.
    """
    recomputed_df, before_df = _refresh_mart(
        DAILY, Warehouse(spark, data_dir, out_dir), first_load
    )
    existing_keys_df = before_df.select(
        *DAILY.keys, lit("updated").alias("action")
    ).distinct()
    return join_null_safe(recomputed_df, existing_keys_df, DAILY.keys, "left").fillna(
        "inserted", "action"
    )


def weekly_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load: datetime = defaults.FIRST_INCREMENTAL_LOAD,
) -> DataFrame:
    """Upsert the weeks affected by new rows, and return them with their previous ``days_tracked``.

    If the mart does not exist yet, it is first built from the rows loaded before ``first_load``.
    """
    recomputed_df, before_df = _refresh_mart(
        WEEKLY, Warehouse(spark, data_dir, out_dir), first_load
    )
    previous_counts_df = before_df.select(
        *WEEKLY.keys, col("days_tracked").alias("previous_days_tracked")
    )
    return join_null_safe(recomputed_df, previous_counts_df, WEEKLY.keys, "left")
