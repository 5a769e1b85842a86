"""Tests for data quality checks, expectation suites and the resulting CLI exit codes."""

import json
import shutil

import pytest
from pyspark.sql.functions import count, count_if

from dayweave import cli
from dayweave.quality import data_tests, suites
from dayweave.sources.frames import create_local_df
from dayweave.sources.topic import KafkaTopic
from dayweave.streaming.runner import Pace
from tests.support import assert_rows_equal, at, fetch_sql_rows


def run_cli(inputs, *args, data=None) -> int:
    dir_args = ["--data", str(data or inputs.data_dir), "--out", str(inputs.out_dir)]
    return cli.run(inputs.spark, cli.build_parser().parse_args([*args, *dir_args]))


def read_stored_failures(inputs, model):
    rows = data_tests.failures_table(inputs.warehouse, model).read().collect()
    return {row.test_name: json.loads(row.failing_row) for row in rows}


def test_invalid_rows_fail_data_tests_and_are_stored(one_person):
    results_df = one_person.run(data_tests.model_test_run, run_time=at("2024-01-11"))
    assert results_df.count() == 22
    assert_rows_equal(
        results_df.filter("NOT passed").drop("passed"),
        [
            ("stage_sleep", "range", "total_sleep_duration", 1),
            ("stage_commits", "unique", "sha", 1),
            ("stage_commits", "not_null", "committed_at", 1),
            ("stage_commits", "not_future", "committed_at", 1),
            ("daily_wellness_mart", "range", "sleep_score", 1),
            ("daily_wellness_mart", "continuity", "day", 1),
        ],
    )
    shas = {
        name: row["sha"]
        for name, row in read_stored_failures(one_person, "stage_commits").items()
    }
    assert shas == {
        "unique_sha": "c2",
        "not_null_committed_at": "c5",
        "not_future_committed_at": "c4",
    }
    gap = read_stored_failures(one_person, "daily_wellness_mart")["continuity_day"]
    assert gap == {"day": "2024-01-10", "prev_day": "2024-01-08"}


def test_filtered_run_overwrites_only_failures_of_selected_tests(one_person):
    assert (
        run_cli(
            one_person,
            "model_test_run",
            "--model",
            "stage_commits",
            "--run-time",
            "2024-01-11",
        )
        == 1
    )
    assert run_cli(one_person, "model_test_run", "--kind", "not_future") == 0
    assert set(read_stored_failures(one_person, "stage_commits")) == {
        "unique_sha",
        "not_null_committed_at",
    }
    with pytest.raises(ValueError, match="No data test"):
        data_tests.select_tests("stage_weather", "range")


def test_malformed_column_fails_only_its_own_tests(one_person):
    one_person.add("raw_activity", {"id": "a", "day": "bad"})
    one_person.run(data_tests.model_test_run, kind="not_null")
    results_df = one_person.stored(data_tests.RESULTS_TABLE)
    errored_df = results_df.filter(
        "failures IS NULL AND NOT passed AND error LIKE '%Malformed day%'"
    )
    assert [(row.model, row.column_name) for row in errored_df.collect()] == [
        ("stage_activity", "day")
    ]
    assert results_df.filter("failures IS NOT NULL").count() == 9


@pytest.mark.parametrize(("in_range", "status"), [(19, "PASS"), (18, "FAIL")])
def test_between_rule_respects_mostly_threshold(spark, in_range, status):
    values = [(100,)] * in_range + [(101,)] * (20 - in_range) + [(None,)] * 50
    suite = suites.Suite(
        "scores", "activity", [suites.Between("score", 0, 100, mostly=0.95)]
    )
    assert (
        suites.evaluate_suite(create_local_df(spark, values, "score int"), suite)
        .first()
        .status
        == status
    )


def test_missing_column_fails_dependent_rules(spark):
    df = create_local_df(spark, [("a", 5)], "id string, steps int")
    result = suites.evaluate_suite(df, suites.load_suite("activity")).first()
    assert (result.status, result.evaluated, result.passed) == ("FAIL", 6, 2)


def test_rule_results_are_consistent_with_suite_results(spark, any_data):
    rule_results_df = suites.suite_rule_results(spark, str(any_data))
    suite_counts_df = rule_results_df.groupBy("suite").agg(
        count("*"), count_if("passed")
    )
    assert_rows_equal(
        suite_counts_df,
        [
            (row[0], *row[3:5])
            for row in fetch_sql_rows(any_data, "validate_staging_suites")
        ],
    )

    scores = [
        row[2]
        for row in fetch_sql_rows(any_data, "dashboard_sleep_scatter")
        if row[2] is not None
    ]
    counts_df = rule_results_df.filter("column_name = 'efficiency'").select(
        "checked", "unexpected"
    )
    assert_rows_equal(
        counts_df, [(len(scores), sum(not 0 <= score <= 100 for score in scores))]
    )


def test_empty_and_unreadable_tables_are_skipped(one_person):
    # Deliberately write a file that is not valid Parquet.
    (one_person.folder("raw_weather") / "broken.parquet").write_text("not a table")
    assert_rows_equal(
        one_person.run(suites.validate_staging_suites),
        [
            ("sleep", "FAIL", 6, 7, 6, 1, "FAIL"),
            ("activity", "SKIP", 0, 0, 0, 0, "FAIL"),
            ("weather", "SKIP", 0, 0, 0, 0, "FAIL"),
        ],
    )


def test_validation_exit_codes(inputs, tmp_path):
    inputs.add("raw_sleep", {"id": "a", "day": "2024-01-01"})
    assert run_cli(inputs, "validate_staging_suites") == 0
    assert run_cli(inputs, "validate_staging_suites", data=tmp_path / "nowhere") == 2

    suite_dir = shutil.copytree(str(suites.BUILT_IN_SUITES), tmp_path / "suites")
    (suite_dir / "weather.json").write_text(
        '{"feed": "weather", "rules": [{"kind": "unheard_of"}]}'
    )
    assert (
        run_cli(inputs, "validate_staging_suites", "--suite-dir", str(suite_dir)) == 1
    )

    inputs.add("raw_sleep", {"id": None})
    assert run_cli(inputs, "validate_staging_suites") == 1


def test_cli_saves_job_result(spark, one_person, tmp_path):
    assert (
        run_cli(
            one_person,
            "future_commits",
            "--run-time",
            "2024-01-11",
            "--save",
            str(tmp_path / "found"),
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "found")).select("sha"), [("c4",)]
    )


def test_cli_parses_stream_options_into_topic_and_trigger_config():
    args = [
        "stream_consume_to_log",
        "--data",
        "d",
        "--kafka",
        "broker.example:9092",
        "beats",
        "--every",
        "5",
    ]
    assert cli.build_job_kwargs(cli.build_parser().parse_args(args)) == {
        "topic": KafkaTopic("broker.example:9092", "beats"),
        "log_dir": None,
        "pace": Pace(every_seconds=5),
    }
