"""Encode and decode heart-rate events as JSON topic messages, for both batch and streaming DataFrames."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    split,
    struct,
    to_json,
    trim,
    url_encode,
    when,
)

from dayweave.functions.json_text import classify_json, parse
from dayweave.functions.parsing import integer, utc_time
from dayweave.functions.times import format_iso_utc, utc_now
from dayweave.operators.rows import with_pushdown_barrier
from dayweave.sources.schemas import EVENT_FIELDS, HEART_MESSAGE, MESSAGE_KEY

# The format publishers use for a complete event, with or without the spaces.
_STANDARD_MESSAGE_TEMPLATE = '{"timestamp": "<timestamp>", "event_type": "<event_type>", "bpm": <bpm>, "device_id": "<device_id>"}'


def decode(messages: DataFrame) -> DataFrame:
    """Add the event fields and an ``accepted`` flag that is true for JSON objects with valid fields.

    Missing fields become null, but an unparseable timestamp or heart rate rejects the whole message.
    Malformed payloads never raise an error.
    """
    parsed = with_parsed_fields(messages)
    typed_columns = {
        "event_ts": expr(utc_time("fields.timestamp")),
        "bpm": expr(integer("fields.bpm")),
    }
    typed = with_pushdown_barrier(parsed, "fields", **typed_columns)
    return typed.withColumns(
        {
            "event_type": col("fields.event_type"),
            "device_id": col("fields.device_id"),
            "accepted": isnotnull("fields")
            & ~_has_invalid_timestamp()
            & ~_has_invalid_bpm(),
        }
    )


def build_log_entries(decoded: DataFrame) -> DataFrame:
    """Return accepted events with an ingestion time and an ``id`` that increases within each topic partition.

    The id is derived from the offset, so it is stable across replays.
    """
    return decoded.filter("accepted").select(
        *MESSAGE_KEY,
        *EVENT_FIELDS,
        (col("msg_offset") + 1).alias("id"),
        utc_now().alias("ingested_at"),
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original bytes and the first ``reason`` that applies."""
    reason = (
        when(isnull("msg_value"), "null_value")
        .when(~is_valid_utf8(_message_text()), "bad_utf8")
        .when(
            isnull("fields"),
            when(classify_json(_message_text()).isNull(), "bad_json").otherwise(
                "not_object"
            ),
        )
        .when(_has_invalid_timestamp(), "bad_timestamp")
        .otherwise("bad_bpm")
    )
    return decoded.filter(~col("accepted")).select(
        *MESSAGE_KEY,
        reason.alias("reason"),
        length("msg_value").alias("value_bytes"),
        "broker_ts",
        "msg_value",
    )


def encode(events: DataFrame) -> DataFrame:
    """Serialise each event to a JSON ``msg_value`` with all four fields, including nulls.

    The event id is not part of the payload. It serves as ``msg_offset`` when no broker assigns offsets.
    """
    message = struct(
        format_iso_utc(col("event_ts")).alias("timestamp"),
        "event_type",
        "bpm",
        "device_id",
    )
    text = to_json(message, {"ignoreNullFields": "false"})
    return events.select(
        col("id").alias("msg_offset"), text.cast("binary").alias("msg_value")
    )


def with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``: the schema's fields as strings, or null unless the value is one valid UTF-8 JSON object.

    Nearly all messages match the standard template, and splitting those on quotes is much cheaper than
    validating and parsing them. This fast path is used only if its fields round-trip to the exact message.
    """
    text = _message_text()
    tokens = col("_pieces")
    candidate_fields = col("_guess")
    split_fields = struct(
        get(tokens, 3).alias("timestamp"),
        get(tokens, 7).alias("event_type"),
        trim(replace(replace(get(tokens, 10), lit(":")), lit(","))).alias("bpm"),
        get(tokens, 13).alias("device_id"),
    )
    parsed_fields = when(
        is_valid_utf8(text) & (classify_json(text) == "object"),
        parse(text, HEART_MESSAGE),
    )
    return (
        messages.withColumn("_pieces", split(text, '"'))
        .withColumn("_guess", split_fields)
        .withColumn(
            "fields",
            when(
                _matches_standard_template(text, candidate_fields), candidate_fields
            ).otherwise(parsed_fields),
        )
        .drop("_pieces", "_guess")
    )


def _matches_standard_template(text: Column, fields: Column) -> Column:
    """Check that ``text`` is the template rendered with ``fields``, with an integer bpm and nothing to escape."""

    def render_template(template: str) -> Column:
        parts = re.split("[<>]", template)
        return concat(
            *(
                fields[part] if index % 2 else lit(part)
                for index, part in enumerate(parts)
            )
        )

    matches_template = text.isin(
        render_template(_STANDARD_MESSAGE_TEMPLATE),
        render_template(_STANDARD_MESSAGE_TEMPLATE.replace(" ", "")),
    )
    # URL encoding detects special characters: it changes everything but ASCII letters, digits and a few safe symbols.
    string_values = concat(
        replace(fields["timestamp"], lit(":")),
        fields["event_type"],
        fields["device_id"],
    )
    is_integer_bpm = fields["bpm"].try_cast("int").cast("string") == fields["bpm"]
    return (
        matches_template & (url_encode(string_values) == string_values) & is_integer_bpm
    )


def _message_text() -> Column:
    return col("msg_value").cast("string")


def _has_invalid_timestamp() -> Column:
    return isnotnull("fields.timestamp") & isnull("event_ts")


def _has_invalid_bpm() -> Column:
    return isnotnull("fields.bpm") & isnull("bpm")
