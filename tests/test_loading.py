"""Tests for landing files, raw snapshots, the load audit and the nightly refresh."""

import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, raise_error

from dayweave.failures import DATA_ERRORS
from dayweave.models import feeds
from dayweave.plans import build, extracts, imports, ingest, nightly
from dayweave.quality import data_tests, suites
from tests.support import assert_matches_sql, assert_rows_equal, at

CONFIGURED_SUBJECT = {
    "has_ring_token": True,
    "has_code_token": True,
    "code_user": "u",
    "weather_setting": "on",
    "lat": 1,
    "lon": 2,
}


def make_response(response_id, feed, body, **overrides):
    return {
        "response_id": response_id,
        "feed": feed,
        "http_status": 200,
        "body": json.dumps(body),
        **overrides,
    }


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def broken(feed):
    return replace(
        feed,
        to_records=lambda body: feed.to_records(
            raise_error("the feed broke").cast("string")
        ),
    )


def test_load_snapshot_lands_records_reports_stats_and_overwrites_previous_load(inputs):
    inputs.add("subjects", CONFIGURED_SUBJECT)
    inputs.add("raw_sleep", {"id": "replaced"}, {"subject_id": 2, "id": "kept"})
    records = [
        {"id": "a", "day": "2024-03-01", "efficiency": 90},
        {"id": "b", "day": "2024-03-06"},
    ]
    inputs.add("api_responses", make_response(1, "sleep", {"data": records}))

    result = ingest.load_snapshot(inputs.warehouse, feeds.SLEEP)

    assert (result.row_count, result.date_range) == (2, "2024-03-01 to 2024-03-06")
    lines = [
        line
        for file in local(result.landing_path).glob("*.json")
        for line in file.read_text().splitlines()
    ]
    assert sorted(json.loads(line)["id"] for line in lines) == ["a", "b"]

    inputs.add("api_responses", make_response(2, "sleep", {"data": []}))
    assert ingest.load_snapshot(inputs.warehouse, feeds.SLEEP).row_count == 0
    assert_rows_equal(inputs.stored("raw.sleep").select("id"), [("kept",)])


@pytest.mark.parametrize(
    "job", [ingest.ingest_sleep, ingest.ingest_weather, ingest.ingest_commits]
)
def test_ingest_is_idempotent(odd_inputs, job):
    table_name = f"raw.{job.__name__.removeprefix('ingest_')}"
    odd_inputs.run(job)
    before = odd_inputs.stored(table_name).collect()
    assert_matches_sql(odd_inputs.run(job), odd_inputs.data_dir, job.__name__)
    assert_rows_equal(odd_inputs.stored(table_name), before)


def test_failed_load_preserves_existing_table(odd_inputs):
    odd_inputs.run(ingest.ingest_activity)
    before = odd_inputs.stored("raw.activity").collect()
    with pytest.raises(DATA_ERRORS):
        ingest.load_snapshot(odd_inputs.warehouse, broken(feeds.ACTIVITY))
    assert_rows_equal(odd_inputs.stored("raw.activity"), before)


def test_disabling_weather_writes_empty_table_with_full_schema(spark, inputs):
    inputs.add("subjects", CONFIGURED_SUBJECT | {"weather_setting": " Skip "})
    inputs.add("raw_weather", {"dt": "1"})
    assert inputs.run(ingest.ingest_weather).isEmpty()
    stored_df = spark.read.parquet(inputs.warehouse.raw_location("weather"))
    assert stored_df.dtypes == inputs.warehouse.input("raw_weather").dtypes


def test_rerun_replaces_only_audit_rows_for_its_run_date(inputs):
    first_date = date(2024, 3, 7)
    second_date = date(2024, 3, 8)
    inputs.add("subjects", CONFIGURED_SUBJECT)
    inputs.add(
        "api_responses",
        make_response(1, "weather", {"dt": 1}, http_status=503),
        make_response(
            2, "weather", {"dt": 2}, http_status=None, fetched_at=at("2024-03-08")
        ),
    )

    def read_weather_audit():
        audit_df = inputs.stored(ingest.LOAD_AUDIT_TABLE).filter("feed = 'weather'")
        return audit_df.select("run_date", "status", "error", isnotnull("landing_path"))

    inputs.run(ingest.nightly_load_audit)
    timeout_row = (second_date, feeds.FETCH_FAILED, "timed out", False)
    assert_rows_equal(
        read_weather_audit(),
        [(first_date, feeds.FETCH_FAILED, "HTTP 503", False), timeout_row],
    )

    inputs.add("api_responses", make_response(3, "weather", {"dt": 3}))
    assert inputs.run(ingest.nightly_load_audit, run_date=first_date).count() == 4
    assert_rows_equal(
        read_weather_audit(), [(first_date, feeds.LOADED, None, True), timeout_row]
    )
    landing_path = (
        inputs.stored(ingest.LOAD_AUDIT_TABLE).agg(F.max("landing_path")).first()[0]
    )
    assert [
        json.loads(file.read_text())["dt"]
        for file in local(landing_path).glob("*/*.json")
    ] == ["3"]


def test_nightly_refresh_writes_all_outputs_and_is_idempotent(odd_inputs, caplog):
    odd_inputs.run(nightly.nightly_refresh)
    assert_matches_sql(
        odd_inputs.run(nightly.nightly_refresh), odd_inputs.data_dir, "nightly_refresh"
    )
    assert odd_inputs.stored(ingest.LOAD_AUDIT_TABLE).count() == 6 * 4
    assert (
        odd_inputs.stored(data_tests.RESULTS_TABLE).filter("error IS NULL").count()
        == 22
    )
    assert odd_inputs.stored(suites.RESULTS).count() == 3
    failed_count = (
        odd_inputs.stored(data_tests.RESULTS_TABLE).filter("NOT passed").count()
    )
    assert f"{failed_count} data tests and 3 suites failed" in caplog.text


def test_build_failure_fails_nightly_refresh(odd_inputs):
    odd_inputs.add("raw_sleep", {"subject_id": 99, "day": "bad"})
    with pytest.raises(DATA_ERRORS, match="Malformed day"):
        odd_inputs.run(nightly.nightly_refresh)
    assert not odd_inputs.warehouse.has(build.WEEKLY_MART)


def test_initial_nightly_refresh_runs_without_existing_raw_tables(inputs):
    for feed in feeds.FEEDS:
        shutil.rmtree(inputs.folder(f"raw_{feed.name}"))
    inputs.add("subjects", CONFIGURED_SUBJECT)
    inputs.add(
        "api_responses",
        make_response(1, "sleep", {"data": [{"day": "2024-03-06", "efficiency": 90}]}),
    )
    assert_rows_equal(
        inputs.run(nightly.nightly_refresh),
        [(1, date(2024, 3, 4), 90.0, None, 0, None, 1)],
    )


def write_records_file(inputs, feed, subject_id, text):
    partition_dir = inputs.data_dir / "saved" / feed / f"subject_id={subject_id}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "records.json").write_text(text)


def test_json_import_replaces_rows_per_subject_and_propagates_to_marts(inputs):
    inputs.add(
        "raw_sleep",
        *({"subject_id": subject_id, "day": "2024-01-01"} for subject_id in (1, 2, 3)),
    )
    session = {
        "id": "a",
        "day": "2024-01-06",
        "efficiency": 90,
        "total_sleep_duration": 28800,
        "extra": [1],
    }
    write_records_file(inputs, "sleep", 1, json.dumps([session, session], indent=2))
    write_records_file(inputs, "sleep", 2, "[]")
    write_records_file(
        inputs,
        "commits",
        1,
        json.dumps([{"sha": "c", "timestamp": "2024-01-06T10:00:00Z"}]),
    )

    assert_rows_equal(
        inputs.run(imports.import_json_files), [("sleep", 2, 2), ("commits", 1, 1)]
    )

    daily_df = inputs.run(build.daily_wellness_mart).select(
        "subject_id", "day", "sleep_hours", "commit_count"
    )
    assert_rows_equal(
        daily_df, [(1, date(2024, 1, 6), 8.0, 1), (3, date(2024, 1, 1), None, 0)]
    )


def test_json_import_fails_on_malformed_file_without_writing(inputs):
    # Intentionally truncated JSON.
    write_records_file(inputs, "sleep", 1, '[{"id": "a"}, {"id"')
    with pytest.raises(DATA_ERRORS):
        inputs.run(imports.import_json_files)
    assert not inputs.warehouse.has("raw.sleep")


def test_feed_failure_preserves_its_table_and_does_not_abort_nightly_refresh(
    odd_inputs, monkeypatch
):
    monkeypatch.setattr(
        ingest,
        "FEEDS",
        [broken(feed) if feed is feeds.ACTIVITY else feed for feed in feeds.FEEDS],
    )

    assert_matches_sql(
        odd_inputs.run(nightly.nightly_refresh), odd_inputs.data_dir, "nightly_refresh"
    )

    warehouse = odd_inputs.warehouse
    assert_rows_equal(
        warehouse.raw("activity"), warehouse.input("raw_activity").collect()
    )
    audit_row = (
        odd_inputs.stored(ingest.LOAD_AUDIT_TABLE)
        .filter("feed = 'activity' AND subject_id = 1")
        .first()
    )
    assert (
        audit_row.status == feeds.FETCH_FAILED and "the feed broke" in audit_row.error
    )


def test_trailing_week_extract_writes_json_arrays_and_respects_as_of_date(inputs):
    inputs.add(
        "raw_sleep",
        *(
            {"day": f"2024-01-{day:02}", "readiness": {"score": "7"}}
            for day in range(1, 12)
        ),
    )

    extract_df = inputs.run(
        extracts.sleep_trailing_week_landing, as_of=date(2024, 1, 10)
    )

    records = [
        record
        for uri in extract_df.inputFiles()
        for record in json.loads(local(uri).read_text())
    ]
    assert sorted(record["day"] for record in records) == [
        f"2024-01-{day:02}" for day in range(4, 11)
    ]
    assert records[0]["readiness"] == {"score": "7"}
    empty_df = inputs.run(extracts.sleep_trailing_week_landing, as_of=date(2020, 1, 1))
    assert empty_df.isEmpty() and empty_df.dtypes == extract_df.dtypes


def test_schema_inference_detects_undeclared_fields_and_types(inputs):
    inputs.add(
        "api_responses",
        make_response(
            1,
            "sleep",
            {"data": [{"id": "a", "breath": {"rate": 14}, "moves": [[1, 2], [3]]}, 5]},
        ),
        make_response(
            2, "sleep", {"data": [{"id": 7, "breath": {"rate": 14.5}, "a.b": True}]}
        ),
        make_response(3, "sleep", {"data": [{"never_loaded": 1}]}, http_status=500),
        {
            **make_response(4, "weather", None),
            "body": '\n{"weather": [\n{"main": "Rain"}, {"main": null}]}',
        },
    )
    assert_rows_equal(
        inputs.run(extracts.infer_raw_schemas),
        [
            ("sleep", "id", "string", 2, 2),
            ("sleep", "breath.rate", "double", 2, 2),
            ("sleep", "moves[][]", "bigint", 2, 3),
            ("sleep", "a.b", "boolean", 2, 1),
            ("weather", "weather[].main", "string", 1, 1),
        ],
    )
    assert_rows_equal(
        inputs.stored("inferred.sleep").select("response_id", "record.breath.rate"),
        [(1, 14.0), (2, 14.5)],
    )


def test_schema_inference_is_case_sensitive(inputs):
    inputs.add(
        "api_responses",
        make_response(
            1, "activity", {"data": [{"steps": 1}, {"Steps": "2"}, {"Steps": "3"}]}
        ),
    )
    expected = [
        ("activity", "steps", "bigint", 3, 1),
        ("activity", "Steps", "string", 3, 2),
    ]
    assert_rows_equal(inputs.run(extracts.infer_raw_schemas), expected)
