"""Storage for per-device time spans, such as sessions and episodes, that late events can update.

A span has ``device_id``, ``start`` and ``end``. It is written to every ``day`` partition it covers, so the
spans around an event can be read from that day's partition regardless of when they started. Each batch
processes only the hourly buckets (slots) of its own devices, and appends only the spans it removes or creates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, to_date

from dayweave.functions.ranges import any_of, compute_covering_ranges
from dayweave.functions.times import EPOCH, timestamp_ntz_literal, time_bucket
from dayweave.operators.rows import union_all
from dayweave.operators.upsert import build_deduplication_sql
from dayweave.sources.scratch import materialize
from dayweave.sources.table import Table
from dayweave.sources.warehouse import Warehouse

_SLOT_DURATION = timedelta(hours=1)
_DEVICE_SLOT_KEYS = ["device_id", "slot"]
_METADATA_COLUMNS = ["day", "batch", "removed"]


def get_span_table(warehouse: Warehouse, name: str) -> Table:
    dedup_sql = build_deduplication_sql(
        "day, device_id, start, end", "batch DESC, removed", unless="removed"
    )
    return warehouse.table(name, "day", order_by="start", fold=dedup_sql)


def get_current_spans(stored_spans: DataFrame) -> DataFrame:
    """Return one row per span, keeping only the copy in the partition of its start day."""
    return stored_spans.filter(col("day") == to_date("start")).drop(*_METADATA_COLUMNS)


def get_covered_slots(spans: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
    """Return each device's distinct slots within ``margin`` of any of its spans."""
    return spans.select("device_id", _explode_slots(margin)).distinct()


def get_slots_around(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> DataFrame:
    """Apply :func:`get_covered_slots` to point-in-time rows and materialize the result."""
    return materialize(
        get_covered_slots(
            df.withColumns({"start": col(time_col), "end": col(time_col)}), margin
        )
    )


def filter_overlapping_spans(spans: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the distinct spans that overlap at least one of the given slots for the same device."""
    return (
        spans.select("*", _explode_slots(timedelta(0)))
        .join(slots, _DEVICE_SLOT_KEYS, "semi")
        .drop("slot")
        .distinct()
    )


def read_overlapping_spans(table: Table, slots: DataFrame) -> DataFrame:
    """Apply :func:`filter_overlapping_spans` to a span table and materialize the result."""
    return materialize(
        filter_overlapping_spans(
            _read_pruned(table, slots, "start", "end").drop(*_METADATA_COLUMNS), slots
        )
    )


def read_rows_in_slots(table: Table, slots: DataFrame, time_col: str) -> DataFrame:
    """Read the rows in the given device slots from a table partitioned by the day of ``time_col``."""
    df = _read_pruned(table, slots, time_col, time_col)
    return (
        df.withColumn("slot", time_bucket(time_col, _SLOT_DURATION))
        .join(slots, _DEVICE_SLOT_KEYS, "semi")
        .drop("slot")
    )


def replace_spans(
    table: Table, stale_spans: DataFrame | None, new_spans: DataFrame, batch_id: int
) -> None:
    """Append ``new_spans`` along with tombstones for ``stale_spans``, which is ``None`` for a new table."""
    tombstones = (
        [] if stale_spans is None else [stale_spans.withColumn("removed", lit(True))]
    )
    changes = union_all([new_spans.withColumn("removed", lit(False)), *tombstones])
    day = explode(sequence(to_date("start"), to_date("end"))).alias("day")
    table.append(
        table.gathered(
            changes.select("*", lit(batch_id).cast("long").alias("batch"), day)
        ),
        batch=batch_id,
    )


def _read_pruned(
    table: Table, slots: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Read only the slots' day partitions, pushing down hour and device range filters for data skipping."""
    slot_stats = (
        slots.groupBy("slot")
        .agg(F.min("device_id").alias("lowest"), F.max("device_id").alias("highest"))
        .collect()
    )
    df = table.read((EPOCH + row.slot * _SLOT_DURATION).date() for row in slot_stats)
    if not slot_stats:
        return df

    def slot_start(slot: int) -> Column:
        return timestamp_ntz_literal(EPOCH) + lit(_SLOT_DURATION) * slot

    slot_ranges = compute_covering_ranges(row.slot for row in slot_stats)
    time_filter = any_of(
        (col(end_col) >= slot_start(low)) & (col(start_col) < slot_start(high + 1))
        for low, high in slot_ranges
    )
    device_bounds = min(row.lowest for row in slot_stats), max(
        row.highest for row in slot_stats
    )
    return df.filter(time_filter & col("device_id").between(*device_bounds))


def _explode_slots(margin: timedelta) -> Column:
    first_slot = time_bucket(col("start") - margin, _SLOT_DURATION)
    last_slot = time_bucket(col("end") + margin, _SLOT_DURATION)
    return explode(sequence(first_slot, last_slot)).alias("slot")
