"""Check that reruns on the same output directory match a full rebuild and report accurate statuses."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from dayweave.failures import DATA_ERRORS
from dayweave.functions.ranges import (
    compute_covering_ranges,
    build_numeric_text_prefilter,
)
from dayweave.models import feeds
from dayweave.models.staging import stage_sleep, read_staging
from dayweave.parallel import parallel_map
from dayweave.plans import commits, history, incremental, ingest, nightly
from dayweave.quality import data_tests, suites
from dayweave.sources.frames import create_local_df
from tests.support import assert_rows_equal, at, get_query_plan, fetch_sql_rows

MARTS = {
    incremental.DAILY: incremental.daily_mart_incremental,
    incremental.WEEKLY: incremental.weekly_mart_incremental,
}


def test_incremental_marts_match_full_rebuild_after_late_data_backfills_loads_and_deletes(
    odd_inputs,
):
    def refresh_and_verify(mart):
        odd_inputs.run(MARTS[mart])
        rebuilt_df = mart.compute(
            *(
                read_staging(odd_inputs.warehouse, feed)
                for feed in ("sleep", "weather", "commits")
            )
        )
        assert_rows_equal(mart.table(odd_inputs.warehouse).read(), rebuilt_df.collect())

    def refresh_and_verify_all():
        parallel_map(odd_inputs.spark, refresh_and_verify, MARTS)

    odd_inputs.add(
        "raw_sleep",
        {"subject_id": 77, "day": "2024-01-06", "loaded_at": at("2024-03-08")},
    )
    refresh_and_verify_all()

    backdated_fields = {"subject_id": 77, "loaded_at": at("2024-01-07")}
    odd_inputs.add(
        "raw_commits", backdated_fields | {"pushed_at": "2024-01-06T10:00:00Z"}
    )
    odd_inputs.add(
        "raw_weather",
        backdated_fields | {"dt": "1.7045424e9", "main": {"humidity": "70"}},
    )
    odd_inputs.run(commits.commits_backfill_merge)
    refresh_and_verify_all()
    late_df = odd_inputs.stored(incremental.DAILY.name).filter("subject_id = 77")
    assert_rows_equal(late_df.select("humidity", "commit_count"), [(70.0, 1)])

    for job in (ingest.ingest_sleep, ingest.ingest_weather, ingest.ingest_commits):
        odd_inputs.run(job)
    refresh_and_verify_all()


def test_deleting_input_file_removes_its_rows_from_mart(inputs):
    inputs.add("raw_sleep", {"day": "2024-01-06"})
    inputs.add("raw_sleep", {"day": "2024-01-07"})
    inputs.run(incremental.daily_mart_incremental)
    (inputs.folder("raw_sleep") / "0002.parquet").unlink()
    inputs.run(incremental.daily_mart_incremental)
    assert_rows_equal(
        inputs.stored(incremental.DAILY.name).select("day"), [(date(2024, 1, 6),)]
    )


@pytest.mark.parametrize(
    ("feed", "bound"),
    [
        ("sleep", "(day,2024-01-06~)"),
        ("commits", "(pushed_at,2024-01-06~)"),
        ("weather", "(dt,1704585600~)"),
    ],
)
def test_affected_date_filters_are_pushed_down_for_every_feed(inputs, feed, bound):
    source_df = incremental.DAILY.source(
        inputs.warehouse, feed, [date(2024, 1, 6), date(2024, 3, 1)]
    )
    assert f"LessThanOrEqual{bound}" in get_query_plan(source_df)


def test_numeric_text_prefilter_accepts_all_number_formats(spark):
    expected = [
        "1704542400",
        " 1704542400",
        "+1704542400",
        "01704542400",
        "1704542400.4",
    ]
    expected += ["17.0455e8", "17045E5", ".17045e10"]
    df = create_local_df(
        spark,
        [(text,) for text in [*expected, "1704400000", "1709999999", "n/a"]],
        "dt string",
    )
    assert [
        row.dt
        for row in df.filter(
            build_numeric_text_prefilter(col("dt"), 1704499199, 1704585600)
        ).collect()
    ] == expected
    assert compute_covering_ranges([9, 1, 2, 4, 20], most=2) == [(1, 9), (20, 20)]


def test_sleep_history_upserts_newly_arrived_raw_rows(inputs):
    inputs.add("raw_sleep", {"id": "a", "efficiency": "80"})
    inputs.run(history.sleep_history_upsert)
    inputs.add(
        "raw_sleep",
        {"id": "a", "efficiency": "81", "loaded_at": at("2024-02-02")},
        {"id": "b"},
    )
    merged_df = inputs.run(history.sleep_history_upsert).select(
        "id", "efficiency", "action"
    )
    assert_rows_equal(merged_df, [("a", 81.0, "unchanged"), ("b", None, "unchanged")])


def test_nightly_audit_reports_only_fetches_for_its_run_date(odd_inputs):
    audit_rows = fetch_sql_rows(odd_inputs.data_dir, "nightly_load_audit")
    run_dates = sorted({row[2] for row in audit_rows})
    odd_inputs.run(nightly.nightly_refresh, run_time=at(str(run_dates[-2])))
    columns = ["subject_id", "feed", "run_date", "status", "row_count", "date_range"]
    assert_rows_equal(
        odd_inputs.stored(ingest.LOAD_AUDIT_TABLE).select(columns),
        [row for row in audit_rows if row[2] == run_dates[-2]],
    )


def make_sleep_response(response_id, body, day, **overrides):
    metadata = {
        "response_id": response_id,
        "feed": "sleep",
        "http_status": 200,
        "fetched_at": at(f"2024-03-{day:02}"),
    }
    return metadata | {"body": body, **overrides}


def test_failed_fetch_falls_back_to_latest_valid_response_without_parsing_older_ones(
    inputs,
):
    valid_body = json.dumps({"data": [{"id": "good"}]})
    inputs.add(
        "subjects", {"has_ring_token": True}, {"subject_id": 2, "has_ring_token": True}
    )
    inputs.add(
        "api_responses",
        make_sleep_response(0, valid_body, 1),
        *(make_sleep_response(day, "<html>", day) for day in range(2, 13)),
    )
    inputs.add(
        "api_responses",
        make_sleep_response(20, "{}", 11, subject_id=2),
        make_sleep_response(21, valid_body, 12, subject_id=2),
    )

    def parse_or_fail_if_stale(body):
        return feeds.SLEEP.to_records(
            when(body == "{}", raise_error("parsed an old body")).otherwise(body)
        )

    load = ingest.load_snapshot(
        inputs.warehouse,
        replace(feeds.SLEEP, to_records=parse_or_fail_if_stale),
        date(2024, 3, 12),
    )
    assert_rows_equal(
        inputs.stored("raw.sleep").select("subject_id", "id"),
        [(1, "good"), (2, "good")],
    )
    assert_rows_equal(
        load.outcomes().select("subject_id", "status", "error", "snapshot_at"),
        [
            (1, feeds.FETCH_FAILED, "body is no JSON object", at("2024-03-01")),
            (2, feeds.LOADED, None, at("2024-03-12")),
        ],
    )


def test_response_bodies_are_not_shuffled(inputs):
    responses_df = inputs.warehouse.input("api_responses")
    plan = get_query_plan(
        ingest.parse_response_bodies(
            feeds.SLEEP, responses_df, responses_df.select("response_id").hint("merge")
        )
    )
    exchanges = [node for node in plan.split("\n\n")[1:] if "Exchange" in node]
    assert exchanges and not any("body" in node for node in exchanges)


def test_staging_view_reflects_new_loads_and_survives_run_without_output_dir(
    spark, inputs
):
    inputs.add("subjects", {"has_ring_token": True})
    inputs.add("raw_sleep", {"id": "old"})
    inputs.add(
        "api_responses",
        make_sleep_response(1, json.dumps({"data": [{"id": "new"}]}), 7),
    )
    inputs.run(stage_sleep)
    inputs.run(ingest.ingest_sleep)
    assert_rows_equal(stage_sleep(spark, str(inputs.data_dir)).select("id"), [("old",)])
    assert_rows_equal(spark.sql("SELECT id FROM staging.sleep"), [("new",)])


def test_suite_validation_raises_on_malformed_data(one_person):
    one_person.add("raw_sleep", {"day": "bad"})
    with pytest.raises(DATA_ERRORS, match="Malformed day"):
        one_person.run(suites.validate_staging_suites)


def test_filtered_run_preserves_other_results_and_isolates_test_errors(one_person):
    one_person.add("raw_activity", {"id": "a", "day": "bad"})
    assert one_person.run(data_tests.model_test_run, model="stage_weather").count() == 2
    results_df = one_person.run(data_tests.model_test_run, model="stage_activity")
    assert_rows_equal(
        results_df.filter("test = 'unique'"),
        [("stage_activity", "unique", "id", 0, True)],
    )
    one_person.run(data_tests.model_test_run, model="stage_weather", kind="unique")
    assert one_person.stored(data_tests.RESULTS_TABLE).count() == 6
