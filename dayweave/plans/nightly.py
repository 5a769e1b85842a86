"""The end-to-end batch pipeline as a single nightly job."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dayweave import defaults
from dayweave.parallel import run_in_parallel
from dayweave.plans.build import WEEKLY_MART, build_weekly_mart
from dayweave.plans.ingest import load_snapshot, run_loaders
from dayweave.quality.data_tests import DATA_TESTS, run_data_tests
from dayweave.quality.suites import run_suites
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
) -> DataFrame:
    """Load the four feeds, rebuild the marts, run all data quality checks, and return the weekly mart.

    The audit records fetch outcomes for the run date, even when an older response was loaded instead.
    A failed feed keeps its existing table. Failed checks are stored in the ``quality`` layer and do not
    remove rows. The job is safe to interrupt and rerun.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    run_date = run_time.date()
    run_loaders(
        warehouse, lambda feed: load_snapshot(warehouse, feed, run_date), [run_date]
    )
    build_marts = partial(build_weekly_mart, warehouse)
    failed_tests, failed_suites = run_in_parallel(
        spark,
        lambda: run_data_tests(warehouse, DATA_TESTS, run_time, build_marts)
        .filter("NOT passed")
        .count(),
        lambda: run_suites(warehouse).filter("status = 'FAIL'").count(),
    )
    if failed_tests or failed_suites:
        log.warning(
            "%s data tests and %s suites failed; see the quality layer",
            failed_tests,
            failed_suites,
        )
    return warehouse.table(WEEKLY_MART).read()
