"""Test statistics that return null when undefined, rather than an error or floating-point noise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    cos,
    count,
    covar_pop,
    lit,
    sequence,
    sin,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)


def has_variation(value: Column) -> Column:
    """Return whether the values in a group differ. This aggregate is exact, unlike comparing a variance with zero."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate complete pairs into a Pearson correlation; null for fewer than three pairs or a constant column."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when((count(x) >= 3) & has_variation(x) & has_variation(y), coefficient)


def t_test_p_value(t_stat: Column, degrees_of_freedom: Column) -> Column:
    """Compute the two-sided p-value of Student's t for positive integer degrees of freedom.

    For integer degrees of freedom the CDF is a finite series in the cosine of
    ``atan(|t_stat| / sqrt(degrees_of_freedom))`` (Abramowitz and Stegun, 26.7.3 and 26.7.4).
    """
    angle = atan(F.abs(t_stat) / sqrt(degrees_of_freedom))
    cosine = cos(angle)
    parity = degrees_of_freedom % 2

    def add_term(acc: Column, power: Column) -> Column:
        next_term = acc["term"] * cosine * cosine * (power + 1) / (power + 2)
        return struct(
            (acc["total"] + acc["term"]).alias("total"), next_term.alias("term")
        )

    powers = F.filter(
        sequence(parity, degrees_of_freedom, lit(2)),
        lambda power: power < degrees_of_freedom,
    )
    initial_value = struct(lit(0.0).alias("total"), F.pow(cosine, parity).alias("term"))
    series = sin(angle) * aggregate(powers, initial_value, add_term)["total"]
    return 1 - when(parity == 1, (angle + series) * 2 / math.pi).otherwise(series)
