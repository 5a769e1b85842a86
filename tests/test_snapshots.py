"""Check record validation, the change feed and snapshot lineage against hand-computed results."""

import json
from datetime import date

from dayweave.models import marts
from dayweave.models.staging import read_staging
from dayweave.plans import build, change_feed, lineage
from dayweave.quality import records
from tests.support import assert_rows_equal, at, stopped_after_commit
from tests.test_loading import CONFIGURED_SUBJECT, make_response


def test_quarantine_reports_each_invalid_field_and_stores_each_record_once(inputs):
    valid_record = dict.fromkeys(records.REQUIRED_FIELDS["activity"], " 1e3 ") | {
        "id": "",
        "day": "2024-03-01",
    }
    invalid_record = valid_record | {"steps": "n/a", "score": None}
    commits = [{"sha": "a"}, {"SHA": "b"}]
    events = [
        {
            "type": "PushEvent",
            "created_at": "2024-03-01T10:00:00Z",
            "payload": {"commits": commits},
        },
        {"type": "WatchEvent", "payload": {"commits": [{}]}},
        {
            "type": "PushEvent",
            "created_at": "noon",
            "payload": {"commits": ['{"sha": "c"}', None]},
        },
    ]
    inputs.add(
        "api_responses",
        make_response(1, "activity", {"data": [valid_record, invalid_record]}),
        make_response(
            2,
            "weather",
            {
                "dt": 1,
                "main": {"temp": True, "humidity": 0, "pressure": "9"},
                "wind": 4,
            },
        ),
        make_response(3, "commits", events),
        make_response(4, "sleep", {"data": [{}]}, http_status=500),
    )
    inputs.run(records.quarantine_api_records)
    assert_rows_equal(
        inputs.run(records.quarantine_api_records).drop("subject_id", "feed"),
        [
            (1, 1, "steps", "unreadable"),
            (1, 1, "score", "missing"),
            (2, 0, "main.temp", "unreadable"),
            (2, 0, "wind.speed", "missing"),
            *((3, index, "sha", "missing") for index in (1, 2, 3)),
            *((3, index, "created_at", "unreadable") for index in (2, 3)),
        ],
    )
    quarantined_df = (
        inputs.stored(records.QUARANTINE_TABLE)
        .filter("feed != 'weather'")
        .orderBy("response_id", "record_index")
    )
    assert [json.loads(row.json) for row in quarantined_df.collect()] == [
        invalid_record,
        {"SHA": "b"},
        '{"sha": "c"}',
        None,
    ]
    assert inputs.warehouse.table(records.QUARANTINE_TABLE).progress["commits"] == {
        "checked": 4,
        "quarantined": 3,
    }


def test_change_feed_reports_inserts_updates_and_deletes_and_refreshes_marts(
    one_person,
):
    sessions = [
        ("2024-01-06", 28800, 90),
        ("2024-01-07", "2.16e4", 80),
        ("2024-01-08", 25200, 99),
    ]
    sessions += [("2024-01-09", 1, 1)]
    sleep_records = [
        dict(zip(["day", "total_sleep_duration", "efficiency"], session))
        for session in sessions
    ]
    one_person.add("subjects", CONFIGURED_SUBJECT)
    one_person.add("raw_sleep", {"day": None})
    one_person.add("raw_weather", {"dt": "1704546000"})
    one_person.add(
        "api_responses",
        make_response(1, "sleep", {"data": sleep_records}),
        make_response(
            2, "weather", {"dt": 1704715200, "main": {"temp": 273.15, "humidity": 40}}
        ),
    )
    assert_rows_equal(
        one_person.run(change_feed.mart_change_feed),
        [
            (1, date(2024, 1, 6), "updated", 2, 1, 0, False, True),
            (1, date(2024, 1, 8), "updated", 1, 1, 0, True, False),
            (1, date(2024, 1, 9), "inserted", 0, 1, 1, None, None),
            (1, date(2024, 1, 10), "deleted", 1, 0, 0, None, None),
            (1, None, "deleted", 1, 0, 0, None, None),
        ],
    )
    assert_rows_equal(
        one_person.stored(change_feed.MART_CHANGES_TABLE).groupBy("side").count(),
        [("old", 5), ("new", 3)],
    )
    staging_dfs = (
        read_staging(one_person.warehouse, feed)
        for feed in ("sleep", "weather", "commits")
    )
    rebuilt_df = marts.daily_wellness_from_staging(*staging_dfs)
    assert_rows_equal(one_person.stored(build.DAILY_MART), rebuilt_df.collect())
    assert_rows_equal(
        one_person.stored(build.WEEKLY_MART), marts.weekly_summary(rebuilt_df).collect()
    )


def test_lineage_tracks_snapshot_across_failed_fetches_and_restart(inputs):
    inputs.add("subjects", {"has_ring_token": True})
    inputs.add("raw_activity", {"id": "old"})
    inputs.add("raw_weather", {"dt": "1"})
    fetched_at = at("2024-03-07 00:10")
    inputs.add(
        "api_responses",
        make_response(1, "sleep", {"data": [{}, {}]}),
        make_response(
            2, "sleep", {"data": []}, http_status=503, fetched_at=at("2024-03-09")
        ),
    )
    with stopped_after_commit(inputs.warehouse.table(lineage.LINEAGE_TABLE)):
        inputs.run(lineage.nightly_snapshot_lineage)

    first_date = date(2024, 3, 7)
    second_date = date(2024, 3, 9)
    assert_rows_equal(
        inputs.run(lineage.nightly_snapshot_lineage).drop("subject_id"),
        [
            ("sleep", first_date, "loaded", 1, fetched_at, 2, 0),
            ("sleep", second_date, "skipped_api_error", 1, fetched_at, 2, 1),
            ("activity", first_date, "skipped_api_error", None, None, 1, 1),
            ("activity", second_date, "skipped_api_error", None, None, 1, 2),
            *(
                ("weather", run_date, "skipped_no_api_key", None, None, 0, 0)
                for run_date in (first_date, second_date)
            ),
            *(
                ("commits", run_date, "skipped_missing_env", None, None, 0, 0)
                for run_date in (first_date, second_date)
            ),
        ],
    )
    assert inputs.warehouse.table("raw.sleep").superseded_folders() == []
