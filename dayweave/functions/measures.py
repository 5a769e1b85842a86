"""Unit conversions and plausible ranges for measures."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, when


class Bounds(NamedTuple):
    """An inclusive range."""

    low: float
    high: float

    def contain(self, column: str) -> Column:
        """Return whether the value is within the bounds, or null for a null value."""
        return col(column).between(self.low, self.high)

    def keep(self, column: str) -> Column:
        """Replace out-of-range values with null."""
        return when(self.contain(column), col(column))


# Plausible range of each measure. Analyses ignore out-of-range values; marts retain them.
NIGHT_SECONDS_BOUNDS = Bounds(3_600, 86_400)
SCORE_BOUNDS = Bounds(0, 100)
RESTING_BPM_BOUNDS = Bounds(30, 120)
BPM_BOUNDS = Bounds(30, 220)
DAILY_STEPS_BOUNDS = Bounds(0, 100_000)
AIR_KELVIN_BOUNDS = Bounds(200, 340)


def hours(seconds: Column) -> Column:
    return seconds / 3600.0
