"""User-defined validation rules, stored in a table and evaluated with a join to scale to any number of rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, expr, lit, when, zeroifnull

from dayweave.functions.parsing import number
from dayweave.operators.rows import union_all
from dayweave.quality.suites import meets_pass_threshold
from dayweave.sources.warehouse import Warehouse

_RULE_KINDS = ("exists", "not_null", "between")


def evaluate_rules(rules: DataFrame, raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return counts and a pass/fail result per rule. Rules with an unknown feed, kind or measure fail.

    Rules are joined to their measure's pre-aggregated value counts rather than to every row.
    """
    value_counts = union_all(
        _value_counts(feed, raw_df) for feed, raw_df in raw_tables.items()
    )
    value = col("value")
    is_not_null_rule = col("kind") == "not_null"
    is_out_of_range = (value < col("min_value")) | (value > col("max_value"))
    rule_counts = (
        value_counts.join(
            rules.filter(col("kind").isin("not_null", "between")), ["feed", "measure"]
        )
        .groupBy("rule_id")
        .agg(
            F.sum(when(is_not_null_rule | value.isNotNull(), col("count"))).alias(
                "checked"
            ),
            F.sum(
                when(
                    when(is_not_null_rule, value.isNull()).otherwise(is_out_of_range),
                    col("count"),
                )
            ).alias("unexpected"),
        )
    )

    is_known_measure = coalesce(
        *(
            when(col("feed") == feed, col("measure").isin(_get_measure_columns(raw_df)))
            for feed, raw_df in raw_tables.items()
        )
    )
    is_valid = coalesce(is_known_measure & col("kind").isin(*_RULE_KINDS), lit(False))
    checked = zeroifnull("checked")
    unexpected = zeroifnull("unexpected")
    results = rules.join(rule_counts, "rule_id", "left").select(
        "rule_id",
        "suite",
        when(is_valid, checked).alias("checked"),
        when(is_valid, unexpected).alias("unexpected"),
        (
            is_valid
            & meets_pass_threshold(checked, unexpected, coalesce("mostly", lit(1.0)))
        ).alias("passed"),
    )
    return results.withColumn(
        "suite_passed", bool_and("passed").over(Window.partitionBy("suite"))
    )


def _get_measure_columns(raw_df: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in raw_df.dtypes
        if data_type == "string" and name not in ("id", "day")
    ]


def _value_counts(feed: str, raw_df: DataFrame) -> DataFrame:
    raw_value_counts = (
        raw_df.unpivot([], _get_measure_columns(raw_df), "measure", "text")
        .groupBy("measure", "text")
        .count()
    )
    return raw_value_counts.select(
        lit(feed).alias("feed"), "measure", expr(number("text")).alias("value"), "count"
    )


def expectation_rule_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate user-defined rules against the raw sleep and activity tables, with a pass/fail result per suite."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    raw_tables = {feed: warehouse.raw(feed) for feed in ("sleep", "activity")}
    return evaluate_rules(warehouse.input("expectation_rules"), raw_tables)
