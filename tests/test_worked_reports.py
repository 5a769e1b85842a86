"""Test reports against hand-calculated results on small datasets covering ties, nulls and boundary values."""

from datetime import date

from dayweave.analytics import correlations, dashboard, habits
from dayweave.plans import build
from dayweave.quality import accounting, monitors
from dayweave.streaming import offsets
from tests.support import assert_rows_equal, at


def january(day: int) -> date:
    return date(2024, 1, day)


def test_consumer_lag(inputs):
    messages = [(0, 10), (0, 19), (1, 5), (1, 7)]
    inputs.add(
        "topic_messages",
        *({"topic_partition": part, "msg_offset": offset} for part, offset in messages),
    )
    commits = [
        ("rewound", 0, 18, 1),
        ("rewound", 0, 12, 2),
        ("rewound", 0, 13, 2),
        ("rewound", 0, 13, 2),
        ("rewound", 0, None, 3),
        ("ahead", 0, 25, 1),
        ("ahead", 1, None, 1),
        ("ahead", 2, 4, 1),
        ("ahead", 3, None, 1),
    ]
    columns = ["group_name", "topic_partition", "next_offset", "committed_at"]
    inputs.add(
        "consumer_offsets",
        *(dict(zip(columns, [*row, at(f"2024-03-0{day}")])) for *row, day in commits),
    )
    assert_rows_equal(
        inputs.run(offsets.consumer_lag),
        [
            ("rewound", 0, 13, 20, 7, 10),
            ("rewound", 1, 5, 8, 3, 10),
            ("ahead", 0, 25, 20, 0, 3),
            ("ahead", 1, 5, 8, 3, 3),
            ("ahead", 2, 4, None, 0, 3),
            ("ahead", 3, None, None, 0, 3),
        ],
    )


def test_latest_vitals(inputs):
    def make_session(subject, efficiency, **overrides):
        return {
            "subject_id": subject,
            "day": "2024-01-05",
            "id": "a",
            "efficiency": efficiency,
            **overrides,
        }

    inputs.add(
        "raw_sleep",
        *(
            make_session(1, "90", id="z", day="2024-01-04"),
            make_session(1, "n/a"),
            make_session(1, "91", day=None),
        ),
        *(
            make_session(2, "90", id=None),
            make_session(2, "91"),
            make_session(2, "70", id="b"),
        ),
        *(make_session(3, "90"), make_session(3, "71", loaded_at=at("2024-02-02"))),
        *(
            make_session(4, "9", readiness={"score": "99"}),
            make_session(4, "72", average_heart_rate="99"),
        ),
        *(
            make_session(4, "72", readiness={"score": "5"}, average_heart_rate=rate)
            for rate in ("60.5", None, "55")
        ),
        make_session(5, "90", day=None),
    )
    expected = [
        (1, None, None, None),
        (2, 70.0, None, None),
        (3, 71.0, None, None),
        (4, 72.0, 5.0, 60.5),
    ]
    assert_rows_equal(
        inputs.run(dashboard.latest_vitals),
        [(subject, january(5), *rest) for subject, *rest in expected],
    )


def test_source_freshness(inputs):
    inputs.add("subjects", {"subject_id": 1})
    on_time = {"loaded_at": at("2024-03-06 23:59")}
    late = {"loaded_at": at("2024-03-07")}
    inputs.add(
        "raw_sleep",
        *({"day": "2024-03-05"} | load for load in (on_time, late, late)),
        {"day": "2024-03-07"},
    )
    inputs.add("raw_activity", {"day": None}, {"subject_id": 2, "day": "2024-03-06"})
    inputs.add("raw_weather", {"dt": "1709683200"}, {"dt": "soon"})
    inputs.add("raw_commits", {"pushed_at": "2024-03-04T23:30:00-05:00"})
    assert_rows_equal(
        inputs.run(monitors.source_freshness),
        [
            (1, "sleep", date(2024, 3, 5), 1, 2, "fresh"),
            (1, "activity", None, None, 0, "missing"),
            (1, "weather", date(2024, 3, 6), 0, 0, "fresh"),
            (1, "commits", date(2024, 3, 4), 2, 0, "stale"),
        ],
    )


def test_schema_drift_flags_only_first_occurrence_after_baseline_day(inputs):
    bodies = [
        (7, '{"a":1}'),
        (8, '{"a":"1"}'),
        (8, '{"a":2}'),
        (8, '{"cut'),
        (9, '{"a":"x"}'),
    ]
    fetch = {"feed": "weather", "http_status": 200}
    inputs.add(
        "api_responses",
        *(
            fetch | {"body": body, "fetched_at": at(f"2024-03-0{day}")}
            for day, body in bodies
        ),
    )
    expected = [(7, "number", 1.0, False), (8, "number", 0.5, False)]
    expected += [(8, "string", 0.5, True), (9, "string", 1.0, False)]
    assert_rows_equal(
        inputs.run(monitors.response_schema_drift),
        [
            ("weather", date(2024, 3, day), "a", json_type, 1, share, new)
            for day, json_type, share, new in expected
        ],
    )


def test_weather_impact(inputs):
    steps = [
        (1, "1000"),
        (1, "500"),
        (1, "100001"),
        (2, "3000"),
        (3, "0"),
        (4, "8000"),
        (5, "n/a"),
    ]
    inputs.add(
        "raw_activity",
        *({"day": f"2024-01-0{day}", "steps": count} for day, count in steps),
    )
    observations = [
        (1, 8, "300", "Snow"),
        (1, 9, "284.9", "Rain"),
        (1, 9, "284.9", None),
        (1, 9, "270", "Clear"),
        (1, 10, "341", "Heat"),
        (2, 9, "280", "RAIN"),
        (3, 9, "285", None),
        (5, 9, "285", "Fog"),
    ]
    inputs.add(
        "raw_weather",
        *(
            {
                "dt": str(1703980800 + 86400 * day + 3600 * hour),
                "main": {"temp": temp},
                "weather": [{"main": condition}],
            }
            for day, hour, temp, condition in observations
        ),
    )
    inputs.add(
        "raw_sleep",
        *(
            {"day": "2024-01-01", "readiness": {"score": score}}
            for score in ("60", "100", "101")
        ),
    )
    assert_rows_equal(
        inputs.run(correlations.weather_impact),
        [
            ("rain", 280, 2, 1, 2000.0, -1000.0, 100.0),
            (None, 285, 1, 1, 0.0, -3000.0, None),
        ],
    )


def test_work_rest_streaks(inputs):
    push_times = ["2024-01-01T10:00:00Z"] * 2 + [
        "2024-01-02T23:59:59-08:00",
        "2024-01-04 00:00:00",
    ]
    push_times += ["2025-01-04T09:00:00", "x"]
    inputs.add("raw_commits", *({"pushed_at": pushed_at} for pushed_at in push_times))
    scores = [(1, "50"), (1, "70"), (2, "101"), (3, "10"), (4, "0")]
    inputs.add(
        "raw_sleep",
        *(
            {"day": f"2024-01-0{day}", "readiness": {"score": score}}
            for day, score in scores
        ),
    )
    assert_rows_equal(
        inputs.run(habits.work_rest_streaks),
        [
            (1, january(1), january(2), 2, 3, 1, 70.0),
            (1, january(4), january(4), 1, 1, 365, 0.0),
            (1, date(2025, 1, 4), date(2025, 1, 4), 1, 1, None, None),
        ],
    )


def test_commit_reconciliation(one_person):
    one_person.add("raw_weather", {"dt": "1704546000"})
    columns = ["raw_commits", "undated", "without_sleep", "recounted", "mart_commits"]
    assert_rows_equal(
        one_person.run(accounting.commit_reconciliation).select(columns),
        [(6, 1, 2, 2, 5)],
    )


def test_fetch_reliability(inputs):
    attempts = [
        (1, 200, "{}"),
        (2, 429, "{}"),
        (2, 399, "{}"),
        (3, None, None),
        (3, 400, "{}"),
        (3, 200, "[]"),
    ]
    columns = ["subject_id", "http_status", "body"]
    inputs.add(
        "api_responses",
        *(dict(zip(columns, attempt), feed="sleep") for attempt in attempts),
    )
    assert_rows_equal(
        inputs.run(accounting.fetch_reliability),
        [("sleep", date(2024, 3, 7), 6, 2, 1, 1, 1, 1, 3, 1, 1)],
    )


def test_weekly_activity_deduplicates_restated_days(inputs):
    inputs.add(
        "raw_activity",
        {"day": "2024-01-06", "steps": "900", "score": "90"},
        {
            "day": "2024-01-06",
            "steps": "100",
            "score": "50",
            "loaded_at": at("2024-02-02"),
        },
        {"day": "2024-01-07", "steps": "20"},
        {"day": "2024-01-08", "steps": "n/a"},
        {"day": None, "steps": "7"},
    )
    mart_df = inputs.run(build.weekly_activity_mart)
    weekly_df = mart_df.select(
        "week_start", "days_tracked", "avg_activity_score", "total_steps"
    )
    assert_rows_equal(
        weekly_df, [(january(1), 2, 50.0, 120), (january(8), 1, None, None)]
    )
