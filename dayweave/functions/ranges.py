"""Build range predicates that can be pushed down to Parquet scans for data skipping."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import lit


def compute_covering_ranges(
    values: Iterable[int], most: int = 16
) -> list[tuple[int, int]]:
    """Return up to ``most`` inclusive ranges that cover all values, splitting at the widest gaps."""
    sorted_values = sorted(set(values))
    gaps = [(low, high) for low, high in pairwise(sorted_values) if high - low > 1]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: most - 1])
    endpoints = [
        *sorted_values[:1],
        *(endpoint for gap in widest_gaps for endpoint in gap),
        *sorted_values[-1:],
    ]
    return list(zip(endpoints[::2], endpoints[1::2]))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR in a balanced expression tree; false if there are none."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def build_numeric_text_prefilter(text: Column, low: int, high: int) -> Column:
    """Build a string-comparison prefilter that matches all numeric strings in range, allowing false positives.

    Numbers with the same digit count sort lexicographically. The exceptions start with a space, sign, decimal
    point or zero, or have a decimal point or exponent within the prefix that they share with a bound.
    """
    low_text, high_text = str(low), str(high)
    if low < 1 or len(low_text) != len(high_text):
        return lit(True)
    extra_prefixes = [low_text[:length] + "." for length in range(1, len(low_text))]
    extra_prefixes += [
        high_text[:length] + exp_char
        for length in range(1, len(high_text))
        for exp_char in "eE"
    ]
    return any_of(
        [
            text.between(low_text, high_text + "~"),
            text < "1",
            *map(text.startswith, extra_prefixes),
        ]
    )
