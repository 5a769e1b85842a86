"""Source monitors: referential integrity, freshness, schema drift and data drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from dayweave import defaults
from dayweave.functions.json_text import infer_object_schemas
from dayweave.functions.sketches import (
    build_hll_sketch,
    unpack_quantiles,
    estimate_quantiles,
)
from dayweave.models import feeds
from dayweave.models.staging import MODELS, read_staging
from dayweave.operators.rows import with_pushdown_barrier, union_all
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

# Loads run the following night, so data up to this many days old is considered on time.
_GRACE_DAYS = 1

# For each feed, maps the measure name used in the profile to its staging column.
_PROFILED_MEASURES = {
    "sleep": {
        "total_sleep_duration": "total_sleep_duration",
        "efficiency": "efficiency",
        "lowest_heart_rate": "hr_lowest",
    },
    "activity": {"score": "exact_score", "steps": "exact_steps"},
    "weather": {"temp": "temp_kelvin", "pressure": "pressure"},
}


def find_unregistered_keys(
    df: DataFrame, registry: DataFrame, key: str, timestamp_column: str
) -> DataFrame:
    """Return non-null keys missing from the registry, with row counts and first and last seen timestamps."""
    key_stats = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count("*").alias("row_count"),
            F.min(timestamp_column).alias("first_seen"),
            F.max(timestamp_column).alias("last_seen"),
        )
    )
    missing_keys = key_stats.join(registry.select(key).distinct(), key, "anti")
    return missing_keys.select(
        col(key).cast("string").alias("missing_key"),
        "row_count",
        "first_seen",
        "last_seen",
    )


def compute_freshness(df: DataFrame, as_of: date) -> DataFrame:
    """Compute ``latest_day`` and ``late_rows`` per subject in a staging table, for days up to ``as_of``."""
    as_of_df = with_pushdown_barrier(df, "day").filter(col("day") <= as_of)
    is_late = datediff(to_date("loaded_at"), "day") > _GRACE_DAYS
    return as_of_df.groupBy("subject_id").agg(
        F.max("day").alias("latest_day"), count_if(is_late).alias("late_rows")
    )


def count_record_schemas(feed: feeds.Feed, responses: DataFrame) -> DataFrame:
    """Count ``records`` per fetch date and schema (``shape``: the top-level fields and their JSON types)."""
    record_schema = explode(
        infer_object_schemas(col("body"), None if feed is feeds.WEATHER else "data")
    ).alias("shape")
    schemas_df = feed.good_responses(responses).select(
        "feed", to_date("fetched_at").alias("fetch_date"), record_schema
    )
    return schemas_df.groupBy("feed", "fetch_date", "shape").agg(
        count("*").alias("records")
    )


def build_field_history(schema_counts: DataFrame) -> DataFrame:
    """Aggregate :func:`count_record_schemas` output by date, field and type, adding ``share`` and ``is_new``."""
    fetch_key = ["feed", "fetch_date"]
    field_key = ["field", "json_type"]
    totals = (
        schema_counts.groupBy(fetch_key)
        .agg(F.sum("records").alias("total"))
        .withColumn("feed_since", F.min("fetch_date").over(Window.partitionBy("feed")))
    )
    field_counts = (
        schema_counts.select(*fetch_key, "records", inline("shape"))
        .groupBy(*fetch_key, *field_key)
        .agg(F.sum("records").alias("records"))
        .withColumn(
            "field_since",
            F.min("fetch_date").over(Window.partitionBy("feed", *field_key)),
        )
    )
    is_new = (col("fetch_date") == col("field_since")) & (
        col("field_since") > col("feed_since")
    )
    return field_counts.join(totals, fetch_key).select(
        *fetch_key,
        *field_key,
        "records",
        (col("records") / col("total")).alias("share"),
        is_new.alias("is_new"),
    )


def profile_loads(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Compute counts, min/max, distinct counts and quantiles of staged measures per load date in one scan."""

    def profile_measure(name: str, value: Column) -> Column:
        return struct(
            lit(name).alias("measure"),
            col("load_date"),
            count("*").alias("row_count"),
            (count("*") - count(value)).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            hll_sketch_estimate(build_hll_sketch(value)).alias("distinct_values"),
            *unpack_quantiles(estimate_quantiles(value)),
        )

    profiles = array(
        *(profile_measure(name, col(column)) for name, column in measures.items())
    )
    by_load_date = df.withColumn("load_date", to_date("loaded_at")).groupBy("load_date")
    return by_load_date.agg(profiles.alias("profiles")).select(inline("profiles"))


def orphan_references(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find stored data that references unregistered subjects or devices."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    subjects = warehouse.input("subjects")
    orphans = {
        f"raw_{feed}": find_unregistered_keys(
            warehouse.raw(feed), subjects, "subject_id", "loaded_at"
        )
        for feed in MODELS
    }
    orphans["heart_events"] = find_unregistered_keys(
        warehouse.heart_log(), subjects, "device_id", "ingested_at"
    )
    return union_all(
        df.select(lit(name).alias("table_name"), "*") for name, df in orphans.items()
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = defaults.FRESHNESS_DAY,
) -> DataFrame:
    """Classify each registered subject's feeds as fresh, stale or missing, and count late-arriving rows."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    freshness = union_all(
        compute_freshness(read_staging(warehouse, feed), as_of).withColumn(
            "feed", lit(feed)
        )
        for feed in MODELS
    )
    expected = warehouse.input("subjects").select(
        "subject_id", explode(lit(list(MODELS))).alias("feed")
    )
    age_days = datediff(lit(as_of), "latest_day")
    return expected.join(freshness, ["subject_id", "feed"], "left").select(
        "subject_id",
        "feed",
        "latest_day",
        age_days.alias("age_days"),
        zeroifnull("late_rows").alias("late_rows"),
        when(age_days.isNull(), "missing")
        .when(age_days > _GRACE_DAYS, "stale")
        .otherwise("fresh")
        .alias("status"),
    )


def response_schema_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile record fields per fetch date to detect added fields, renamed fields and type changes."""
    responses = Warehouse(spark, data_dir, out_dir).input("api_responses")
    schema_counts = union_all(
        count_record_schemas(feed, responses)
        for feed in (feeds.SLEEP, feeds.ACTIVITY, feeds.WEATHER)
    )
    return build_field_history(materialize(schema_counts))


def approx_load_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the main measures per load date to track data quality and drift over time.

    Row counts, null counts and min/max are exact. Distinct counts are within 5% and quantiles within 1% of rank.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    return union_all(
        profile_loads(read_staging(warehouse, feed), measures)
        for feed, measures in _PROFILED_MEASURES.items()
    )
