"""Configuration checks, response validation and record parsing for the four API feeds.

A response body is normally parsed in a single pass. On a type mismatch, parsing falls back to one element at
a time, so that a malformed record does not affect the others. Non-object elements have no fields, even if
they are strings containing a JSON-encoded object.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    transform,
    trim,
    when,
)

from dayweave.functions.json_text import (
    classify_json,
    objects_in,
    parse,
    try_parse_as_type,
)
from dayweave.operators.rows import with_pushdown_barrier
from dayweave.sources import schemas

LOADED = "loaded"
SKIPPED_DISABLED = "skipped_no_api_key"
SKIPPED_NOT_CONFIGURED = "skipped_missing_env"
FETCH_FAILED = "skipped_api_error"

PUSH_EVENT = "PushEvent"

_EVENT_HEADER_SCHEMA = "type string, created_at string, repo struct<name: string>"
_EVENT_SCHEMA = (
    f"{_EVENT_HEADER_SCHEMA}, payload struct<commits: array<{schemas.PUSHED_COMMIT}>>"
)


@dataclass(frozen=True)
class Feed:
    """Definition of an API feed.

    Attributes:
        body_kind: the expected JSON type of a valid response body.
        skip_status: builds the skip reason expression over ``subjects``; null if the subject is fetched.
        documents: extracts the objects in a valid body as JSON strings, for jobs that declare no schema.
        to_records: parses a valid body into an array of raw-table records.
        window_days: the number of days a response covers, if it covers a date range.
    """

    name: str
    body_kind: str
    skip_status: Callable[[], Column]
    documents: Callable[[Column], Column]
    to_records: Callable[[Column], Column]
    window_days: int | None = None

    def responses(self, all_responses: DataFrame) -> DataFrame:
        return all_responses.filter(col("feed") == self.name)

    def answered(self, all_responses: DataFrame) -> DataFrame:
        """Return this feed's responses with an HTTP status below 400, without reading their bodies."""
        return self.responses(all_responses).filter(col("http_status") < 400)

    def good_responses(self, all_responses: DataFrame) -> DataFrame:
        flagged_df = with_pushdown_barrier(
            self.answered(all_responses), is_good=self.has_good_body()
        )
        return flagged_df.filter("is_good").drop("is_good")

    def has_good_body(self) -> Column:
        return classify_json(col("body")).eqNullSafe(self.body_kind)

    def fetch_error(self) -> Column:
        """Return the error message expression for failed or invalid responses."""
        status = col("http_status")
        return (
            when(status.isNull(), "timed out")
            .when(status >= 400, concat(lit("HTTP "), status.cast("string")))
            .otherwise(f"body is no JSON {self.body_kind}")
        )

    def records(self) -> Column:
        """Parse the records of a valid response. The result is null or empty if there are none."""
        return self.to_records(col("body"))

    @cached_property
    def records_if_good(self) -> Column:
        """Records of a successful HTTP response, null only for an invalid body. Cached as it is slow to build."""
        return when(self.has_good_body(), coalesce(self.records(), array()))


def build_push_commit_records(
    repo: Column, created_at: Column, commits: Column
) -> Column:
    """Build the raw-table records for one push, using the push timestamp for every commit."""
    return transform(
        commits,
        lambda commit: struct(
            repo["name"].alias("repo"),
            commit["sha"].alias("sha"),
            commit["message"].alias("message"),
            commit["author"]["name"].alias("author_name"),
            commit["author"]["email"].alias("author_email"),
            commit["url"].alias("url"),
            created_at.alias("pushed_at"),
            lit(None).cast("string").alias("detail_json"),
        ),
    )


def filter_push_events(account_events: DataFrame) -> DataFrame:
    return account_events.filter(col("event_type") == PUSH_EVENT)


def explode_archived_commits(account_events: DataFrame) -> DataFrame:
    """Explode archived push events into one row per commit, keeping ``subject_id`` and ``event_id``."""
    commits = build_push_commit_records(
        col("repo"), col("created_at"), col("payload.commits")
    )
    return filter_push_events(account_events).select(
        "subject_id", "event_id", inline(commits)
    )


def _parse_documents(documents: Column, schema: str) -> Column:
    return transform(documents, lambda document: parse(document, schema))


def _extract_data_documents(body: Column) -> Column:
    return objects_in(body, "data")


def _make_data_parser(schema: str) -> Callable[[Column], Column]:
    return lambda body: coalesce(
        try_parse_as_type(body, f"struct<data: array<struct<{schema}>>>")["data"],
        _parse_documents(_extract_data_documents(body), schema),
    )


def _parse_weather_records(body: Column) -> Column:
    return array(parse(body, schemas.WEATHER_RECORD))


def _parse_commit_records(body: Column) -> Column:
    def parse_event(event_json: Column) -> Column:
        commits = _parse_documents(
            objects_in(event_json, "payload", "commits"), schemas.PUSHED_COMMIT
        )
        return parse(event_json, _EVENT_HEADER_SCHEMA).withField(
            "payload", struct(commits.alias("commits"))
        )

    def build_records(push: Column) -> Column:
        return build_push_commit_records(
            push["repo"], push["created_at"], push["payload"]["commits"]
        )

    events = coalesce(
        try_parse_as_type(body, f"array<struct<{_EVENT_SCHEMA}>>"),
        transform(objects_in(body), parse_event),
    )
    pushes = F.filter(events, lambda event: event["type"] == PUSH_EVENT)
    return flatten(array_compact(transform(pushes, build_records)))


def _skip_unless_configured(is_configured: Column) -> Column:
    return when(~coalesce(is_configured, lit(False)), SKIPPED_NOT_CONFIGURED)


def _ring_skip_status() -> Column:
    return _skip_unless_configured(col("has_ring_token"))


def _code_skip_status() -> Column:
    return _skip_unless_configured(col("has_code_token") & (col("code_user") != ""))


def _weather_skip_status() -> Column:
    setting = coalesce("weather_setting", lit(""))
    is_disabled = (setting == "") | lower(trim(setting)).isin("skip", "none")
    return when(is_disabled, SKIPPED_DISABLED).otherwise(
        _skip_unless_configured(isnotnull("lat") & isnotnull("lon"))
    )


SLEEP = Feed(
    "sleep",
    "object",
    _ring_skip_status,
    _extract_data_documents,
    _make_data_parser(schemas.SLEEP_RECORD),
    window_days=7,
)
ACTIVITY = Feed(
    "activity",
    "object",
    _ring_skip_status,
    _extract_data_documents,
    _make_data_parser(schemas.ACTIVITY_RECORD),
    window_days=7,
)
WEATHER = Feed("weather", "object", _weather_skip_status, array, _parse_weather_records)
COMMITS = Feed("commits", "array", _code_skip_status, objects_in, _parse_commit_records)

FEEDS = (SLEEP, ACTIVITY, WEATHER, COMMITS)
