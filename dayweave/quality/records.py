"""Validate fetched records against their feed's required fields and quarantine invalid records."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from dayweave.functions.json_text import extract_array_elements, objects_in, parse
from dayweave.functions.parsing import number, wall_time
from dayweave.models import feeds
from dayweave.models.feeds import Feed
from dayweave.operators.rows import with_pushdown_barrier, union_all
from dayweave.sources.schemas import RECORD_SCHEMAS
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quality.quarantined_records"

REQUIRED_FIELDS = {
    "sleep": [
        "id",
        "day",
        "total_sleep_duration",
        "rem_sleep_duration",
        "deep_sleep_duration",
        "efficiency",
        "lowest_heart_rate",
        "average_heart_rate",
    ],
    "activity": [
        "id",
        "day",
        "score",
        "active_calories",
        "total_calories",
        "steps",
        "sedentary_time",
    ],
    "weather": ["dt", "main.temp", "main.humidity", "main.pressure", "wind.speed"],
    "commits": ["sha", "created_at"],
}
# These accept any non-null value. created_at must parse as a timestamp, and all other fields as numbers.
_FREE_TEXT_FIELDS = ("id", "day", "sha")


def validate_records(feed: Feed, responses: DataFrame) -> DataFrame:
    """Return each record in the feed's valid responses with its ``problems``, plus its ``json`` if invalid."""
    id_columns = ["response_id", "subject_id", "feed", "record_index"]
    element = posexplode(_extract_records(feed)).alias("record_index", "element")
    exploded_df = feed.good_responses(responses).select("*", element)
    record = parse(
        when(col("element.is_object"), col("element.json")), RECORD_SCHEMAS[feed.name]
    )
    parsed_df = with_pushdown_barrier(exploded_df, record=record).select(
        *id_columns, "element.*", "record.*"
    )
    validated_df = parsed_df.withColumn(
        "problems",
        array_compact(array(*map(_validate_field, REQUIRED_FIELDS[feed.name]))),
    )
    return validated_df.select(
        *id_columns, "problems", when(size("problems") > 0, col("json")).alias("json")
    )


def _extract_records(feed: Feed) -> Column:
    """Extract the records of a valid response in body order. Commits inherit their push event's ``created_at``."""
    body = col("body")
    if feed is feeds.WEATHER:
        return array(struct(body.alias("json"), lit(True).alias("is_object")))
    if feed is not feeds.COMMITS:
        return extract_array_elements(body, "data")

    def extract_commits(event: Column) -> Column:
        commits = when(
            event["head"]["type"] == feeds.PUSH_EVENT,
            extract_array_elements(event["text"], "payload", "commits"),
        )
        return transform(
            commits,
            lambda commit: commit.withField("created_at", event["head"]["created_at"]),
        )

    def with_event_header(event_json: Column) -> Column:
        return struct(
            event_json.alias("text"),
            parse(event_json, "type string, created_at string").alias("head"),
        )

    return flatten(
        array_compact(
            transform(transform(objects_in(body), with_event_header), extract_commits)
        )
    )


def _validate_field(field: str) -> Column:
    parse_expr = (
        field
        if field in _FREE_TEXT_FIELDS
        else wall_time(field) if field == "created_at" else number(field)
    )
    problem = when(isnull(field), "missing").otherwise("unreadable")
    return when(
        expr(parse_expr).isNull(),
        struct(lit(field).alias("field"), problem.alias("problem")),
    )


def quarantine_api_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine records with missing or unparseable required fields, and return one row per invalid field.

    The quarantine table stores each invalid record once, with its JSON. Per-feed counts of checked and
    quarantined records are logged and saved as the table's progress metadata.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    validated_df = materialize(
        union_all(
            validate_records(feed, warehouse.input("api_responses"))
            for feed in feeds.FEEDS
        )
    )
    counts = {feed.name: {"checked": 0, "quarantined": 0} for feed in feeds.FEEDS}
    for feed, total_count, invalid_count in (
        validated_df.groupBy("feed").agg(count("*"), count("json")).collect()
    ):
        counts[feed] = {"checked": total_count, "quarantined": invalid_count}
    log.info("Validated records: %s", counts)
    quarantined_df = (
        warehouse.table(QUARANTINE_TABLE)
        .replace(validated_df.dropna(subset="json"), **counts)
        .read()
    )
    failures = quarantined_df.select("*", inline("problems"))
    return failures.select(
        "response_id", "record_index", "field", "subject_id", "feed", "problem"
    )
