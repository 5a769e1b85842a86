"""Fixed-size, mergeable sketches, sized to stay well within the error bounds stated in the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx, when, xxhash64

# 2^14 registers give a standard error of about 0.8%, so 5% is more than six standard errors away.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_hll_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def estimate_quantiles(value: Column) -> Column:
    """Aggregate values into an array of approximate ``QUANTILES``. Each estimate is an observed value."""
    return percentile_approx(value, list(QUANTILES.values()), _QUANTILE_ACCURACY)


def unpack_quantiles(estimates: Column) -> list[Column]:
    return [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
