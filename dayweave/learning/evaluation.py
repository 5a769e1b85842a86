"""Record model evaluation metrics on holdout data."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_evaluation_metrics(
    warehouse: Warehouse, model: str, holdout: DataFrame, **metrics: Column
) -> None:
    """Write the aggregated metrics to the single-row table ``evaluation.<model>`` and log them."""
    summary = holdout.agg(*(metric.alias(name) for name, metric in metrics.items()))
    log.info(
        "Held-out results of %s: %s",
        model,
        warehouse.store(f"evaluation.{model}", summary).first().asDict(),
    )
