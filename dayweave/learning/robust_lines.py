"""Robust linear regression using the Huber loss to limit the influence of outliers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from dayweave.analytics.dashboard import dashboard_sleep_scatter
from dayweave.sources.frames import create_local_df
from dayweave.sources.scratch import materialize

# Scale the Hessian contribution of points beyond the threshold. At 1 the step is reweighted least squares
# (IRLS), which always lowers the loss; near 0 it is a Newton step, which converges immediately near the optimum.
_DAMPING_FACTORS = (1.0, 0.1, 0.005, 1e-8)
# Summation order changes the loss by about this fraction, so smaller improvements are floating-point noise.
_LOSS_TOLERANCE = 1e-14
# Minimum expected relative loss reduction for trying a step. Gives about ten digits of precision in the fit.
_MIN_EXPECTED_IMPROVEMENT = 1e-21
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class _CandidateFit:
    """A line (value at the mean x, slope) with its total loss, negative gradient (``pull``) and Hessian terms."""

    line: np.ndarray
    loss: float
    pull: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray

    def next_lines(self) -> list[np.ndarray]:
        """Return the next candidate lines, or an empty list if no step is expected to measurably reduce the loss."""
        hessians = (
            self.inner_curvature + damping * self.outer_curvature
            for damping in _DAMPING_FACTORS
        )
        steps = [_solve_newton_step(hessian, self.pull) for hessian in hessians]
        return [
            self.line + step
            for step in steps
            if step @ self.pull > _MIN_EXPECTED_IMPROVEMENT * self.loss
        ]


def fit_huber_lines(points: DataFrame, threshold: float) -> DataFrame:
    """Fit a Huber regression of ``y`` on ``x`` for each ``metric``. Assumes a small number of metrics.

    Each iteration evaluates several steps for all metrics in one aggregation and keeps the best per metric.
    A metric with fewer than two distinct x values gets null coefficients.
    """
    weighted_points = materialize(
        points.groupBy("metric", "x", "y").agg(count("*").alias("weight"))
    )

    def weighted_mean(col_name: str) -> Column:
        return (F.sum(col("weight") * col(col_name)) / F.sum("weight")).alias(col_name)

    metric_stats = weighted_points.groupBy("metric").agg(
        F.sum("weight").alias("points"),
        weighted_mean("x"),
        weighted_mean("y"),
        (F.min("x") < F.max("x")).alias("has_slope"),
    )
    solvable_metrics = {
        row.metric: row for row in metric_stats.collect() if row.has_slope
    }
    x_means = {metric: row.x for metric, row in solvable_metrics.items()}

    best_fits: dict[str, _CandidateFit] = {}
    candidates = {
        metric: [np.array([row.y, 0.0])] for metric, row in solvable_metrics.items()
    }
    for _ in range(_MAX_ITERATIONS):
        if not any(candidates.values()):
            break
        current_fits = _select_best_fits(
            weighted_points, candidates, x_means, threshold
        )
        candidates = {}
        for metric, fit in current_fits.items():
            previous_loss = best_fits[metric].loss if metric in best_fits else np.inf
            if fit.loss <= previous_loss * (1 + _LOSS_TOLERANCE):
                best_fits[metric] = fit
            if fit.loss < previous_loss * (1 - _LOSS_TOLERANCE):
                candidates[metric] = fit.next_lines()
    else:
        raise ArithmeticError(
            f"The Huber fit did not settle within {_MAX_ITERATIONS} passes"
        )

    fit_rows = [
        (
            metric,
            float(fit.line[0] - fit.line[1] * x_means[metric]),
            float(fit.line[1]),
            fit.loss,
        )
        for metric, fit in best_fits.items()
    ]
    fits_df = create_local_df(
        points.sparkSession,
        fit_rows,
        "metric string, intercept double, slope double, loss double",
    )
    return metric_stats.join(fits_df, "metric", "left").select(
        "metric",
        "points",
        "intercept",
        "slope",
        (col("loss") / col("points")).alias("mean_loss"),
    )


def _select_best_fits(
    weighted_points: DataFrame,
    candidates: dict[str, list[np.ndarray]],
    x_means: dict[str, float],
    threshold: float,
) -> dict[str, _CandidateFit]:
    """Evaluate all candidate lines in one scan and return the lowest-loss fit for each metric."""
    candidate_lines = coalesce(
        *(
            when(
                col("metric") == metric,
                lit([[*line.tolist(), x_means[metric]] for line in lines]),
            )
            for metric, lines in candidates.items()
            if lines
        )
    )
    line = col("line")
    x = col("x")
    residual = col("residual")
    weight = col("weight")
    residuals_df = (
        weighted_points.withColumn("line", explode(candidate_lines))
        .withColumns({"height": line[0], "slope": line[1], "x": x - line[2]})
        .withColumn("residual", col("y") - col("height") - col("slope") * x)
    )
    clipped_residual = greatest(least(residual, lit(threshold)), lit(-threshold))
    is_inlier = F.abs(residual) <= threshold

    def build_hessian(robust_weight: Column) -> Column:
        h00, h01, h11 = (
            F.sum(weight * robust_weight * x_power) for x_power in (lit(1.0), x, x * x)
        )
        return array(array(h00, h01), array(h01, h11))

    candidate_stats = residuals_df.groupBy("metric", "height", "slope").agg(
        F.sum(weight * clipped_residual * (residual - clipped_residual / 2)).alias(
            "loss"
        ),
        array(
            F.sum(weight * clipped_residual), F.sum(weight * clipped_residual * x)
        ).alias("pull"),
        build_hessian(is_inlier.cast("double")).alias("inner"),
        build_hessian(
            when(is_inlier, 0.0).otherwise(threshold / F.abs(residual))
        ).alias("outer"),
    )
    best_rows = {
        row.metric: row
        for row in sorted(
            candidate_stats.collect(), key=lambda row: row.loss, reverse=True
        )
    }
    return {
        metric: _CandidateFit(
            np.array([row.height, row.slope]),
            row.loss,
            *map(np.array, (row.pull, row.inner, row.outer)),
        )
        for metric, row in best_rows.items()
    }


def _solve_newton_step(hessian: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, with diagonal scaling to avoid ill-conditioning from extreme x values."""
    scale = 1 / np.sqrt(np.diag(hessian))
    return (
        scale
        * np.linalg.lstsq(
            hessian * np.outer(scale, scale), neg_gradient * scale, rcond=None
        )[0]
    )


def robust_sleep_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: float = 5.0,
) -> DataFrame:
    """Fit robust trend lines to the scatter plots of efficiency and heart rate against sleep hours."""
    metrics = ["efficiency", "average_heart_rate"]
    scatter_df = dashboard_sleep_scatter(spark, data_dir, out_dir).withColumnRenamed(
        "sleep_hours", "x"
    )
    fits_df = fit_huber_lines(
        scatter_df.unpivot("x", metrics, "metric", "y").dropna(), threshold
    )
    metrics_df = create_local_df(
        spark, [(metric,) for metric in metrics], "metric string"
    )
    return metrics_df.join(fits_df, "metric", "left").fillna(0, "points")
