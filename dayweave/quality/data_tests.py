"""Zero-tolerance data tests for the seven models. A test passes only if no row fails it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    to_json,
)

from dayweave import defaults
from dayweave.failures import DATA_ERRORS, summarize_error
from dayweave.functions.measures import NIGHT_SECONDS_BOUNDS, SCORE_BOUNDS, Bounds
from dayweave.models import daily
from dayweave.models.staging import MODELS, read_staging
from dayweave.operators.rows import union_all
from dayweave.parallel import parallel_map, run_in_parallel
from dayweave.plans import build
from dayweave.quality.violations import (
    find_continuity_violations,
    is_after,
    label_failures,
    find_duplicate_keys,
)
from dayweave.sources.table import Table
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "quality.test_results"

_TEST_KEY = ["model", "test", "column_name"]

# Models are named after the jobs that build them. Those not listed here are staging views.
_STORED_MODELS = {
    "daily_health_weather": build.HEALTH_WEATHER_TABLE,
    "daily_wellness_mart": build.DAILY_MART,
    "weekly_summary_mart": build.WEEKLY_MART,
}


@dataclass(frozen=True)
class DataTest:
    model: str
    kind: str
    column: str
    bounds: Bounds | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"

    def row_condition(self, run_time: datetime) -> Column | None:
        """Return the row-level failure predicate, or None for tests that compare multiple rows."""
        match self.kind:
            case "not_null":
                return isnull(self.column)
            case "range":
                return ~self.bounds.contain(self.column)
            case "not_future":
                return is_after(self.column, run_time)
        return None

    def compare_rows(self, df: DataFrame) -> DataFrame:
        match self.kind:
            case "unique":
                return find_duplicate_keys(df, self.column)
            case "continuity":
                return find_continuity_violations(
                    daily.aggregate_daily(df, copies=count("*"))
                )
        raise ValueError(f"Unknown kind of test: {self.kind}")


def _key_tests(model: str, column: str) -> list[DataTest]:
    return [DataTest(model, "not_null", column), DataTest(model, "unique", column)]


DATA_TESTS = (
    *_key_tests("stage_sleep", "id"),
    DataTest("stage_sleep", "not_null", "day"),
    DataTest("stage_sleep", "range", "total_sleep_duration", NIGHT_SECONDS_BOUNDS),
    *_key_tests("stage_activity", "id"),
    DataTest("stage_activity", "not_null", "day"),
    DataTest("stage_activity", "range", "activity_score", SCORE_BOUNDS),
    *_key_tests("stage_weather", "dt"),
    *_key_tests("stage_commits", "sha"),
    DataTest("stage_commits", "not_null", "committed_at"),
    DataTest("stage_commits", "not_future", "committed_at"),
    *_key_tests("daily_health_weather", "day"),
    *_key_tests("daily_wellness_mart", "day"),
    DataTest("daily_wellness_mart", "range", "sleep_score", SCORE_BOUNDS),
    DataTest("daily_wellness_mart", "continuity", "day"),
    *_key_tests("weekly_summary_mart", "week_start"),
)


def select_tests(model: str | None = None, kind: str | None = None) -> list[DataTest]:
    """Filter the tests by model, kind or both. Raise ``ValueError`` if none match."""
    tests = [
        test
        for test in DATA_TESTS
        if model in (None, test.model) and kind in (None, test.kind)
    ]
    if not tests:
        raise ValueError(f"No data test has model {model!r} and kind {kind!r}")
    return tests


def find_failing_rows(
    df: DataFrame, tests: Sequence[DataTest], run_time: datetime
) -> DataFrame:
    """Return one model's failures for the given tests: ``test_name``, ``subject_id`` and the row as JSON."""

    def format_failures(failing_df: DataFrame, test_name: Column) -> DataFrame:
        fields = [
            column
            for column in failing_df.columns
            if column not in ("subject_id", "test_name")
        ]
        row_json = to_json(struct(*fields), {"ignoreNullFields": "false"})
        return failing_df.select(
            test_name.alias("test_name"), "subject_id", row_json.alias("failing_row")
        )

    row_checks, failures = {}, []
    for test in tests:
        condition = test.row_condition(run_time)
        if condition is None:
            failures.append(format_failures(test.compare_rows(df), lit(test.name)))
        else:
            row_checks[test.name] = condition
    if row_checks:
        failures.append(
            format_failures(
                label_failures(df, row_checks, "test_name"), col("test_name")
            )
        )
    return union_all(failures)


def failures_table(warehouse: Warehouse, model: str) -> Table:
    """Return the table that stores a model's failing rows, partitioned by test name."""
    return warehouse.table(f"quality.failures.{model}", "test_name")


def run_data_tests(
    warehouse: Warehouse,
    tests: Sequence[DataTest],
    run_time: datetime,
    build_models: Callable[[], object],
) -> DataFrame:
    """Run tests on the current models, store the failing rows, and store and return one result per test.

    Staging views are tested concurrently with ``build_models``, and stored models after it finishes.
    A test that cannot run fails with an ``error`` and a null count, without stopping the other tests.
    Stored results for tests outside ``tests`` are preserved.
    """

    def run_test_batch(batch: Sequence[DataTest]) -> DataFrame:
        model = batch[0].model
        test_names = [test.name for test in batch]
        try:
            failing_df = find_failing_rows(
                _read_model(warehouse, model), batch, run_time
            )
            stored_df = (
                failures_table(warehouse, model)
                .replace_partitions(failing_df, test_names)
                .read(test_names)
            )
            counts = stored_df.agg(
                *(count_if(col("test_name") == name).alias(name) for name in test_names)
            )
            return _build_test_results(counts, batch, error=None)
        except DATA_ERRORS as exc:
            if len(batch) > 1:
                return union_all(run_test_batch([test]) for test in batch)
            log.error(
                "Could not run %s of %s: %s", test_names[0], model, summarize_error(exc)
            )
            null_counts = warehouse.spark.range(1).select(
                lit(None).cast("bigint").alias(test_names[0])
            )
            return _build_test_results(null_counts, batch, summarize_error(exc))

    def run_model_tests(model: str) -> DataFrame:
        return run_test_batch([test for test in tests if test.model == model])

    spark = warehouse.spark
    models = dict.fromkeys(test.model for test in tests)

    def run_view_tests() -> list[DataFrame]:
        return parallel_map(
            spark,
            run_model_tests,
            [model for model in models if model not in _STORED_MODELS],
        )

    def build_and_test_tables() -> list[DataFrame]:
        build_models()
        return parallel_map(
            spark,
            run_model_tests,
            [model for model in models if model in _STORED_MODELS],
        )

    view_results, table_results = run_in_parallel(
        spark, run_view_tests, build_and_test_tables
    )
    is_selected = concat_ws(" ", *_TEST_KEY).isin(
        [f"{test.model} {test.kind} {test.column}" for test in tests]
    )
    retained_results = (
        [warehouse.table(RESULTS_TABLE).read().filter(~is_selected)]
        if warehouse.has(RESULTS_TABLE)
        else []
    )
    return warehouse.store(
        RESULTS_TABLE, union_all(view_results + table_results + retained_results)
    ).filter(is_selected)


def _read_model(warehouse: Warehouse, model: str) -> DataFrame:
    if model in _STORED_MODELS:
        return warehouse.table(_STORED_MODELS[model]).read()
    feed = model.removeprefix("stage_")
    return read_staging(warehouse, feed).select(*MODELS[feed].columns)


def _build_test_results(
    counts: DataFrame, tests: Sequence[DataTest], error: str | None
) -> DataFrame:
    results = [
        struct(
            lit(test.model).alias("model"),
            lit(test.kind).alias("test"),
            lit(test.column).alias("column_name"),
            col(test.name).alias("failures"),
            col(test.name).eqNullSafe(0).alias("passed"),
        )
        for test in tests
    ]
    return counts.select(
        inline(array(*results)), lit(error).cast("string").alias("error")
    )


def model_test_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_time: datetime = defaults.RUN_TIME,
    model: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Run the 22 data tests, optionally filtered by model or kind, and store their failing rows.

    Stored models are tested as is. If a required model is missing, the layers are built first.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    tests = select_tests(model, kind)
    required_tables = {
        _STORED_MODELS[test.model] for test in tests if test.model in _STORED_MODELS
    }

    def build_models_if_missing() -> None:
        try:
            if not all(warehouse.has(name) for name in required_tables):
                build.build_weekly_mart(warehouse)
        except DATA_ERRORS as exc:
            log.error("Could not build the models: %s", summarize_error(exc))

    return run_data_tests(warehouse, tests, run_time, build_models_if_missing).drop(
        "error"
    )
