"""Helpers for small square matrices aggregated in Spark, with one row and column per feature."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

# Variances and correlation matrix eigenvalues below these tolerances are floating-point noise.
_VARIANCE_TOLERANCE = 1e-18
_COLLINEARITY_TOLERANCE = 1e-10


def build_symmetric_matrix(
    entry_fn: Callable[[str, str], Column], columns: Sequence[str]
) -> Column:
    """Build a nested array of ``entry_fn(a, b)``. Symmetric entries share one expression, computed once."""
    return array(
        *(array(*(entry_fn(*sorted((a, b))) for b in columns)) for a in columns)
    )


def is_singular(covariance: np.ndarray, variances: np.ndarray | None = None) -> bool:
    """Return whether the matrix is numerically singular after scaling by ``variances`` (default: its diagonal)."""
    variances = np.diag(covariance) if variances is None else variances
    if not np.isfinite(covariance).all() or variances.min() < _VARIANCE_TOLERANCE:
        return True
    scale = np.sqrt(variances)
    return bool(
        np.linalg.eigvalsh(covariance / np.outer(scale, scale)).min()
        < _COLLINEARITY_TOLERANCE
    )


def weighted_sum(weights: Sequence[float], columns: Sequence[str]) -> Column:
    return sum(
        (
            float(weight) * col(name)
            for weight, name in zip(weights, columns, strict=True)
        ),
        lit(0.0),
    )
