"""JSON extracts of source data, and schema inference for JSON responses."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    flatten,
    inline,
    lit,
    replace,
    size,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from dayweave import defaults
from dayweave.functions.json_text import UNLIMITED_PARSER_OPTIONS, truncate_long_keys
from dayweave.models.feeds import FEEDS, Feed
from dayweave.operators.rows import union_all
from dayweave.parallel import parallel_map
from dayweave.sources.formats import JSON_ARRAYS
from dayweave.sources.frames import create_empty_df
from dayweave.sources.scratch import new_scratch_path
from dayweave.sources.warehouse import Warehouse

_COLUMN_PROFILE_SCHEMA = "feed string, column_path string, data_type string, records bigint, value_count bigint"


def filter_trailing_days(raw_df: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return the raw rows for the last ``days`` days, up to and including ``as_of``.

    ISO dates sort lexicographically, and comparing them as strings lets Parquet skip older row groups.
    """
    return raw_df.filter(
        col("day").between(str(as_of - timedelta(days - 1)), str(as_of))
    )


def sleep_trailing_week_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.LAST_HISTORY_DAY,
) -> DataFrame:
    """Write the last seven days of sleep as JSON array files and return the records read back from them."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    landing_table = warehouse.table(
        "landing.sleep_trailing_week", file_format=JSON_ARRAYS
    )
    landing_table.replace(
        filter_trailing_days(warehouse.raw("sleep"), as_of).drop("loaded_at")
    )
    return (
        landing_table.read()
        .withColumn("readiness_score", col("readiness.score"))
        .drop("readiness")
    )


def parse_with_inferred_schema(feed: Feed, responses_df: DataFrame) -> DataFrame:
    """Parse each JSON object in the feed's valid responses into a ``record`` struct with an inferred schema.

    Spark infers the schema from all records in parallel. A field with conflicting types becomes a
    string. If all records are empty, the result has no ``record`` column.
    """
    document = explode(feed.documents(col("body"))).alias("document")
    documents_df = feed.good_responses(responses_df).select(
        "subject_id", "response_id", document
    )
    # Valid JSON has line breaks only between tokens, so it is safe to strip them to get one line per record.
    single_line_json = replace(
        replace(truncate_long_keys(col("document")), lit("\n")), lit("\r")
    )
    json_prefix = concat(
        lit('{"subject_id":'), "subject_id", lit(',"response_id":'), "response_id"
    )
    objects_df = documents_df.dropna(subset="document")
    json_lines_df = objects_df.select(
        concat(json_prefix, lit(',"record":'), single_line_json, lit("}"))
    )
    path = new_scratch_path(responses_df.sparkSession)
    json_lines_df.write.text(path)
    # An explicit encoding makes the parser measure field names in characters rather than bytes.
    return responses_df.sparkSession.read.options(**UNLIMITED_PARSER_OPTIONS).json(
        path, mode="FAILFAST", encoding="UTF-8"
    )


def profile_columns(records_df: DataFrame) -> DataFrame:
    """Return the path, data type and non-null value count of each leaf field in the ``record`` struct."""
    leaf_fields = _iter_leaf_fields(
        array("record"), records_df.schema["record"].dataType, ""
    )
    profiles = [
        struct(
            lit(path.removeprefix(".")).alias("column_path"),
            lit(leaf_type.simpleString()).alias("data_type"),
            count("*").alias("records"),
            F.sum(size(array_compact(values))).alias("value_count"),
        )
        for path, leaf_type, values in leaf_fields
    ]
    return records_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _iter_leaf_fields(
    values: Column, data_type: DataType, path: str
) -> Iterator[tuple[str, DataType, Column]]:
    """Yield the leaf fields of a nested type. ``values`` is an array of one record's values at ``path``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                values[field.name], field.dataType, f"{path}.{field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(
            flatten(array_compact(values)), data_type.elementType, f"{path}[]"
        )
    else:
        yield path, data_type, values


def infer_raw_schemas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load every feed with an inferred schema into ``inferred.<feed>`` and list the columns found.

    Fields that a source adds or renames show up here without any change to the declared schemas.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    # JSON keys are case-sensitive (``steps`` vs. ``Steps``). A new session leaves the caller's config unchanged.
    case_sensitive_warehouse = Warehouse(spark.newSession(), data_dir, warehouse.root)
    case_sensitive_warehouse.spark.conf.set("spark.sql.caseSensitive", "true")

    def load_and_profile(feed: Feed) -> DataFrame:
        records_df = parse_with_inferred_schema(
            feed, case_sensitive_warehouse.input("api_responses")
        )
        if "record" not in records_df.columns:
            return create_empty_df(
                case_sensitive_warehouse.spark, _COLUMN_PROFILE_SCHEMA
            )
        stored_df = case_sensitive_warehouse.store(f"inferred.{feed.name}", records_df)
        return profile_columns(stored_df).select(lit(feed.name).alias("feed"), "*")

    return warehouse.store(
        "inferred.columns", union_all(parallel_map(spark, load_and_profile, FEEDS))
    )
