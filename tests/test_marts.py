"""Tests for full and incremental builds, history tables and the dashboard, on data small enough to verify by hand."""

import json
import logging
from datetime import date

import pytest

from dayweave.analytics import dashboard
from dayweave.failures import DATA_ERRORS
from dayweave.plans import build, commits, history, incremental
from dayweave.sources.frames import create_local_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    fetch_sql_rows,
    stopped_before_commit,
)


def january(day: int) -> date:
    return date(2024, 1, day)


def test_builds_marts_for_single_subject(spark, one_person):
    expected_weekly = [
        (1, january(1), 85.0, 7.0, 3, 50.0, 2),
        (1, january(8), 90.0, 7.0, 0, 32.0, 2),
    ]
    assert_rows_equal(one_person.run(build.weekly_summary_mart), expected_weekly)
    assert_rows_equal(spark.table("marts.weekly_summary"), expected_weekly)
    assert_rows_equal(
        spark.table("marts.daily_wellness"),
        [
            (1, january(6), 90.0, 8.0, 50.0, 70.0, "Rain", 2),
            (1, january(7), 80.0, 6.0, None, None, None, 1),
            (1, january(8), 104.0, 7.0, 32.0, 40.0, None, 0),
            (1, january(10), 76.0, None, None, None, None, 0),
        ],
    )
    assert spark.table("intermediate.daily_health_weather").count() == 4
    assert spark.sql("SELECT max(efficiency) FROM staging.sleep").first()[0] == 104


def test_rebuild_overwrites_tables_and_second_weather_observation_fans_out_join(
    one_person,
):
    one_person.run(build.weekly_summary_mart)
    one_person.add("raw_weather", {"dt": "1704546000"})
    weekly_df = one_person.run(build.weekly_summary_mart).select(
        "week_start", "total_commits", "days_tracked"
    )
    assert_rows_equal(weekly_df, [(january(1), 5, 3), (january(8), 0, 2)])


def test_malformed_date_fails_build_and_preserves_tables(one_person):
    one_person.run(build.weekly_summary_mart)
    table_names = [build.HEALTH_WEATHER_TABLE, build.DAILY_MART, build.WEEKLY_MART]
    before = {name: one_person.stored(name).collect() for name in table_names}
    one_person.add("raw_sleep", {"day": "bad"})
    with pytest.raises(DATA_ERRORS, match="Malformed day"):
        one_person.run(build.weekly_summary_mart)
    for name in table_names:
        assert_rows_equal(one_person.stored(name), before[name])


@pytest.mark.parametrize(
    ("mart", "job", "full_build"),
    [
        (incremental.DAILY, incremental.daily_mart_incremental, "daily_wellness_mart"),
        (
            incremental.WEEKLY,
            incremental.weekly_mart_incremental,
            "weekly_summary_mart",
        ),
    ],
    ids=["daily", "weekly"],
)
def test_incremental_refresh_matches_full_build_and_rewrites_only_affected_partitions(
    odd_inputs, mart, job, full_build
):
    table = mart.table(odd_inputs.warehouse)
    odd_inputs.run(job)
    assert_rows_equal(table.read(), fetch_sql_rows(odd_inputs.data_dir, full_build))
    files_before = set(table.read().inputFiles())

    odd_inputs.add(
        "raw_sleep",
        {
            "day": "2024-02-12",
            "total_sleep_duration": "99999",
            "loaded_at": at("2024-03-07"),
        },
    )
    with stopped_before_commit(table):
        odd_inputs.run(job)
    assert set(table.read().inputFiles()) == files_before

    assert not odd_inputs.run(job).isEmpty()
    assert_rows_equal(table.read(), fetch_sql_rows(odd_inputs.data_dir, full_build))
    assert all(
        "=2024-02-12/" in uri for uri in files_before ^ set(table.read().inputFiles())
    )
    assert table.progress["loaded_through"] == "2024-03-07T00:00:00"
    assert odd_inputs.run(job).isEmpty()


def test_sleep_upsert_is_idempotent_for_history_and_quarantine(odd_inputs):
    odd_inputs.run(history.sleep_history_upsert)
    before = {
        name: odd_inputs.stored(name).collect()
        for name in (history.SLEEP_HISTORY_TABLE, history.SLEEP_QUARANTINE_TABLE)
    }
    assert_matches_sql(
        odd_inputs.run(history.sleep_history_upsert),
        odd_inputs.data_dir,
        "sleep_history_upsert",
    )
    for name, rows in before.items():
        assert rows
        assert_rows_equal(odd_inputs.stored(name), rows)


def test_sleep_upsert_updates_session_day_and_ignores_stale_version(inputs):
    inputs.add("raw_sleep", {"id": "a", "day": "2024-01-06"})
    for response_id, (day, fetched_at) in enumerate(
        [("2024-01-07", "2024-03-08"), ("2024-01-09", "2024-03-07")]
    ):
        body = json.dumps(
            {"data": [{"id": "a", "day": day, "readiness": {"score": 70}}]}
        )
        response = {
            "response_id": response_id,
            "feed": "sleep",
            "http_status": 200,
            "fetched_at": at(fetched_at),
        }
        inputs.add("api_responses", response | {"body": body})
        assert_rows_equal(
            inputs.run(history.sleep_history_upsert).select("day", "action"),
            [(january(7), "updated")],
        )
    assert inputs.stored(history.SLEEP_HISTORY_TABLE).first().readiness_score == 70


def test_backfill_preserves_existing_commits_and_is_idempotent(odd_inputs):
    existing_df = odd_inputs.warehouse.input("raw_commits")
    inserted_keys = (
        odd_inputs.run(commits.commits_backfill_merge)
        .select("subject_id", "sha")
        .collect()
    )

    assert odd_inputs.run(commits.commits_backfill_merge).isEmpty()

    stored_df = odd_inputs.warehouse.raw("commits")
    assert existing_df.exceptAll(stored_df).isEmpty()
    assert_rows_equal(
        stored_df.exceptAll(existing_df).select("subject_id", "sha"), inserted_keys
    )
    assert (
        not stored_df.exceptAll(existing_df)
        .dropna(subset=["message", "author_name", "url"])
        .isEmpty()
    )


@pytest.mark.parametrize(
    "page",
    [
        dashboard.dashboard_daily_vitals,
        dashboard.dashboard_weekly_sleep,
        dashboard.dashboard_sleep_stages,
        dashboard.dashboard_commit_histogram,
    ],
)
def test_dashboard_series_are_sorted_by_time_with_nulls_last(odd_inputs, page):
    sort_keys = [
        (row[0], row[1] is None, str(row[1])) for row in odd_inputs.run(page).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_dashboard_uses_mart_with_required_columns_and_falls_back_to_raw_when_empty(
    spark, one_person
):
    schema = "subject_id bigint, week date, avg_sleep_hours double, avg_sleep_duration double, sleep_efficiency double"
    mart_df = create_local_df(spark, [(9, january(1), 1.0, 27000.0, 88.0)], schema)
    one_person.warehouse.store(build.WEEKLY_MART, mart_df)
    expected = [
        (9, january(1), "avg_sleep_hours", 7.5),
        (9, january(1), "avg_efficiency", 88.0),
    ]
    assert_rows_equal(one_person.run(dashboard.dashboard_weekly_sleep), expected)

    one_person.warehouse.store(build.WEEKLY_MART, mart_df.limit(0))
    fallback_df = one_person.run(dashboard.dashboard_weekly_sleep).select("value")
    assert_rows_equal(fallback_df, [(5.125,), (75.0,), (7.0,), (90.0,)])


def test_dashboard_warns_about_missing_columns(spark, one_person, caplog):
    one_person.run(build.daily_wellness_mart)
    with caplog.at_level(logging.WARNING):
        assert one_person.run(dashboard.dashboard_daily_vitals).count() == 18
        assert dashboard.build_commit_histogram(
            create_local_df(spark, [(1, "c")], "subject_id long, sha string")
        ).isEmpty()
    assert (
        "no column for efficiency, readiness_score, average_heart_rate" in caplog.text
    )
    assert "No commit data" in caplog.text
