"""Validation filters and aggregates for heart-rate events, shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, to_date, try_divide

from dayweave.functions.measures import BPM_BOUNDS, Bounds

# Number of most recent events, by arrival order, included in a live summary.
RECENT_EVENT_LIMIT = 100

DEVICE_DAY_KEY = ["device_id", "day"]


def timed_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``device_id`` and ``event_ts``."""
    return events.filter(isnotnull("device_id") & isnotnull("event_ts"))


def readings(events: DataFrame, bounds: Bounds = BPM_BOUNDS) -> DataFrame:
    """Keep events with a device, a timestamp and a heart rate within ``bounds``, and add ``day``."""
    return (
        timed_events(events)
        .filter(bounds.contain("bpm"))
        .withColumn("day", to_date("event_ts"))
    )


def get_device_subjects(subjects: DataFrame) -> DataFrame:
    """Return the subject-to-device mapping. A device can belong to multiple subjects."""
    return subjects.select("subject_id", "device_id").filter(isnotnull("device_id"))


def mean_rate() -> Column:
    """Compute ``avg_bpm`` from ``bpm_sum`` and ``bpm_count``, which are stored because means cannot be merged."""
    return try_divide("bpm_sum", "bpm_count").alias("avg_bpm")
