"""Expectation suites: named sets of rules for a staging table that tolerate a fraction of unexpected values.

Suites are defined in JSON files; see ``suite_definitions`` for the three built-in suites. All rules
in a suite are evaluated in one aggregation, over the whole table or per subject.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    to_date,
    try_divide,
    when,
)

from dayweave.failures import DATA_ERRORS, summarize_error, is_table_read_error
from dayweave.models.staging import MODELS, read_staging
from dayweave.operators.rows import union_all
from dayweave.parallel import parallel_map
from dayweave.sources.frames import create_local_df
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULTS = "quality.suite_results"
SUITE_NAMES = ("sleep", "activity", "weather")
BUILT_IN_SUITES = files("dayweave.quality") / "suite_definitions"

_RESULT_SCHEMA = "suite string, status string, row_count bigint, evaluated int, passed int, failed int, overall string"


def meets_pass_threshold(
    checked: Column, unexpected: Column, mostly: Column | float
) -> Column:
    """Return whether the fraction of valid values is at least ``mostly``. True if no values were checked."""
    return coalesce(try_divide(checked - unexpected, checked) >= mostly, lit(True))


def _build_rule_outcome(
    rule: str,
    column: str | None,
    checked: Column,
    unexpected: Column,
    mostly: float = 1.0,
) -> Column:
    return struct(
        lit(rule).alias("rule"),
        lit(column).cast("string").alias("column_name"),
        checked.cast("bigint").alias("checked"),
        unexpected.cast("bigint").alias("unexpected"),
        (checked.isNotNull() & meets_pass_threshold(checked, unexpected, mostly)).alias(
            "passed"
        ),
    )


def _missing_column_outcome(rule: str, column: str) -> Column:
    unknown_count = lit(None).cast("bigint")
    return _build_rule_outcome(rule, column, unknown_count, unknown_count)


@dataclass(frozen=True)
class HasColumns:
    """Expect the table to contain these columns. Extra columns are allowed."""

    names: list[str]

    def outcome(self, columns: Sequence[str]) -> Column:
        return _build_rule_outcome(
            "columns",
            None,
            lit(len(self.names)),
            lit(len(set(self.names) - set(columns))),
        )


@dataclass(frozen=True)
class NotNull:
    """Expect the column to contain no nulls."""

    column: str

    def outcome(self, columns: Sequence[str]) -> Column:
        if self.column not in columns:
            return _missing_column_outcome("not_null", self.column)
        return _build_rule_outcome(
            "not_null", self.column, count("*"), count("*") - count(self.column)
        )


@dataclass(frozen=True)
class Between:
    """Expect the fraction of non-null values within the inclusive bounds to be at least ``mostly``."""

    column: str
    low: float
    high: float
    mostly: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            isinstance(value, int | float)
            for value in (self.low, self.high, self.mostly)
        ):
            raise TypeError(f"The bounds and share for {self.column} must be numbers")

    def outcome(self, columns: Sequence[str]) -> Column:
        if self.column not in columns:
            return _missing_column_outcome("between", self.column)
        out_of_range_count = count_if(~col(self.column).between(self.low, self.high))
        return _build_rule_outcome(
            "between", self.column, count(self.column), out_of_range_count, self.mostly
        )


_RULE_KINDS = {"columns": HasColumns, "not_null": NotNull, "between": Between}


class InvalidSuiteError(ValueError):
    """A suite's definition is missing or malformed."""


@dataclass(frozen=True)
class Suite:
    name: str
    feed: str
    rules: Sequence[HasColumns | NotNull | Between]

    def outcomes(self, df: DataFrame) -> Column:
        """Build an aggregate expression that returns an array of each rule's counts and pass/fail result."""
        return array(*(rule.outcome(df.columns) for rule in self.rules))


def load_suite(name: str, suite_dir: Traversable = BUILT_IN_SUITES) -> Suite:
    try:
        definition = json.loads(
            (suite_dir / f"{name}.json").read_text(encoding="utf-8")
        )
        rules = [_RULE_KINDS[rule.pop("kind")](**rule) for rule in definition["rules"]]
        if definition["feed"] not in MODELS or not rules:
            raise ValueError("A suite needs a known feed and at least one rule")
        return Suite(name, definition["feed"], rules)
    except (OSError, ValueError, KeyError, TypeError, AttributeError) as exc:
        raise InvalidSuiteError(f"Cannot load the suite {name}: {exc!r}") from exc


def evaluate_suite(
    df: DataFrame, suite: Suite, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate the suite over all rows, or per group if ``group_keys`` is given."""
    pass_flags = suite.outcomes(df)["passed"]
    counts = df.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        size(array_remove(pass_flags, False)).alias("passed"),
    )
    has_rows = col("row_count") > 0
    evaluated = when(has_rows, len(suite.rules)).otherwise(0)
    passed = when(has_rows, col("passed")).otherwise(0)
    return counts.select(
        *group_keys,
        lit(suite.name).alias("suite"),
        when(~has_rows, "SKIP")
        .when(passed == evaluated, "PASS")
        .otherwise("FAIL")
        .alias("status"),
        "row_count",
        evaluated.alias("evaluated"),
        passed.alias("passed"),
        (evaluated - passed).alias("failed"),
    )


def run_suites(
    warehouse: Warehouse, suite_dir: Traversable = BUILT_IN_SUITES
) -> DataFrame:
    """Validate the staging tables, then store and return one row per suite with the ``overall`` status.

    A suite is skipped if its table is empty or unreadable; one that cannot be loaded fails the overall status.
    Other errors, such as a malformed date or an aborted stage, are raised so they cannot be mistaken for a pass.
    """

    def run_suite(name: str) -> tuple:
        try:
            suite = load_suite(name, suite_dir)
            return evaluate_suite(read_staging(warehouse, suite.feed), suite).first()
        except InvalidSuiteError as suite_error:
            log.error("%s", suite_error)
            return name, "FAIL", 0, 0, 0, 0
        except DATA_ERRORS as data_error:
            if not is_table_read_error(data_error):
                raise
            log.warning("Skipping the suite %s: %s", name, summarize_error(data_error))
            return name, "SKIP", 0, 0, 0, 0

    results = parallel_map(warehouse.spark, run_suite, SUITE_NAMES)
    overall_status = (
        "FAIL" if any(status == "FAIL" for _, status, *_ in results) else "PASS"
    )
    return warehouse.store(
        RESULTS,
        create_local_df(
            warehouse.spark, [(*row, overall_status) for row in results], _RESULT_SCHEMA
        ),
    )


def validate_staging_suites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    suite_dir: str | None = None,
) -> DataFrame:
    """Validate staged sleep, activity and weather data against their suites and report an overall status.

    ``suite_dir`` is a local directory of suite definitions to use instead of the built-in ones.
    """
    return run_suites(
        Warehouse(spark, data_dir, out_dir),
        Path(suite_dir) if suite_dir else BUILT_IN_SUITES,
    )


def suite_rule_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report counts for each of the 19 suite rules, to show why a suite failed or how close it was to failing."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def compute_rule_results(suite: Suite) -> DataFrame:
        df = read_staging(warehouse, suite.feed)
        outcomes = df.agg(suite.outcomes(df).alias("outcomes"))
        return outcomes.select(lit(suite.name).alias("suite"), inline("outcomes"))

    return union_all(compute_rule_results(load_suite(name)) for name in SUITE_NAMES)


def subject_suite_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the three suites per registered subject to identify subjects with failing feeds."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    suites = [load_suite(name) for name in SUITE_NAMES]
    results = union_all(
        evaluate_suite(read_staging(warehouse, suite.feed), suite, ["subject_id"])
        for suite in suites
    )
    expected = warehouse.input("subjects").select(
        "subject_id", explode(lit(list(SUITE_NAMES))).alias("suite")
    )
    return (
        expected.join(results, ["subject_id", "suite"], "left")
        .fillna("SKIP", "status")
        .fillna(0)
    )


def load_suite_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the three suites per load date to identify when a feed started failing."""
    warehouse = Warehouse(spark, data_dir, out_dir)

    def evaluate_by_load_date(suite: Suite) -> DataFrame:
        df = read_staging(warehouse, suite.feed).withColumn(
            "load_date", to_date("loaded_at")
        )
        return evaluate_suite(df, suite, ["load_date"])

    return union_all(evaluate_by_load_date(load_suite(name)) for name in SUITE_NAMES)
