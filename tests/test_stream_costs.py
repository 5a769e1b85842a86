"""Check that micro-batch cost scales with batch size, not table size, and that all jobs share one event log."""

import json
from datetime import timedelta

import pytest

from dayweave.analytics.heart_rate import recent_heart_events
from dayweave.jobs import all_jobs
from dayweave.sources.frames import create_local_df
from dayweave.sources.topic import FolderTopic, KafkaTopic, is_unread
from dayweave.streaming import (
    consumer,
    episodes,
    joins,
    merges,
    recent,
    sensor,
    spans,
    topic_jobs,
    wear_sessions,
)
from dayweave.streaming.messages import decode
from tests.support import assert_matches_sql, assert_rows_equal, at, get_query_plan

NOON = at("2024-01-01 12:00")
DEVICE_COUNT = 300

# Maps each streaming job to its output table and the number of rows that one late event appends.
SINGLE_EVENT_ROW_COUNTS = {
    "stream_heart_windows": (merges.HEART_WINDOWS_TABLE, 2),
    "stream_activity_upsert": (merges.CURRENT_ACTIVITY_TABLE, 1),
    "stream_dedup_events": (merges.CLEAN_EVENTS_TABLE, 1),
    "stream_device_summary": (recent.DEVICE_SUMMARIES_TABLE, 1),
    "stream_wear_sessions": (wear_sessions.SESSIONS_TABLE, 2),
    "stream_elevated_episodes": (episodes.EPISODES_TABLE, 2),
    "stream_push_heart_rate": (joins.PUSH_RATES_TABLE, 1),
}


def make_heart_event(device, offset_seconds):
    event_ts = NOON + timedelta(seconds=offset_seconds)
    return {
        "id": 1000 * device + offset_seconds,
        "device_id": f"d{device}",
        "event_ts": event_ts,
        "bpm": 150,
    }


def make_activity_response(number, subject_id):
    body = json.dumps({"data": [{"day": "2024-01-01", "steps": number}]})
    return {
        "response_id": number,
        "subject_id": subject_id,
        "feed": "activity",
        "http_status": 200,
        "body": body,
    }


@pytest.mark.parametrize("name", SINGLE_EVENT_ROW_COUNTS)
def test_late_event_writes_only_affected_rows(spark, inputs, name):
    devices, (table_name, expected_count) = (
        range(DEVICE_COUNT),
        SINGLE_EVENT_ROW_COUNTS[name],
    )
    push_event = {"event_type": "PushEvent", "created_at": "2024-01-01T12:00:00Z"}
    inputs.add("subjects", *({"subject_id": n, "device_id": f"d{n}"} for n in devices))
    inputs.add(
        "account_events",
        *(push_event | {"event_id": n, "subject_id": n} for n in devices),
    )
    inputs.add("api_responses", *(make_activity_response(n, n) for n in devices))
    inputs.add(
        "heart_events",
        *(make_heart_event(n, second) for n in devices for second in range(0, 60, 10)),
    )
    inputs.run(all_jobs()[name])
    table = inputs.warehouse.table(table_name)
    files_before = set(table.read().inputFiles())

    inputs.add("heart_events", make_heart_event(7, 25))
    inputs.add("api_responses", make_activity_response(DEVICE_COUNT, 7))

    assert_matches_sql(inputs.run(all_jobs()[name]), inputs.data_dir, name)
    assert spark.read.parquet(table.latest_write).count() == expected_count
    assert files_before < set(table.read().inputFiles())


def test_span_scan_is_pruned_to_batch_day_hour_and_devices(spark, inputs):
    midnight_events = [
        make_heart_event(1, 43_200 + 86_400 * day + second)
        for day in range(3)
        for second in (-10, 10)
    ]
    inputs.add("heart_events", *midnight_events)
    inputs.run(wear_sessions.stream_wear_sessions)
    batch_df = create_local_df(
        spark, [("d1", at("2024-01-02 23:30"))], "device_id string, time timestamp_ntz"
    )
    table = inputs.warehouse.table(wear_sessions.SESSIONS_TABLE)

    spans_df = spans.read_rows_in_slots(
        table, spans.get_slots_around(batch_df, "time"), "start"
    )

    assert {
        path.split("/")[-2] for path in spans_df.inputFiles() if "day=" in path
    } == {"day=2024-01-02"}
    assert "GreaterThanOrEqual(start,2024-01-02T23:00)" in get_query_plan(spans_df)
    assert "LessThanOrEqual(device_id,d1)" in get_query_plan(spans_df)


def test_idle_sensor_reads_only_last_summary_events_and_skips_write(inputs):
    inputs.add("heart_events", *({"id": n} for n in range(1, 301)))
    inputs.run(sensor.sensor_summary_runs)
    table = inputs.warehouse.table(sensor.SENSOR_RUNS_TABLE)
    previous_write = table.latest_write
    inputs.run(sensor.sensor_summary_runs)
    assert table.latest_write == previous_write
    assert "GreaterThanOrEqual(id,201)" in get_query_plan(
        sensor.read_events_from_last_summary(inputs.warehouse.event_log, table.progress)
    )


def test_resume_offsets_are_pushed_down_to_source(spark, inputs):
    options = KafkaTopic("broker.example:9092", "beats").stream_options(
        500, {0: 17, 1: 4}
    )
    assert json.loads(options["startingOffsets"]) == {"beats": {"0": 17, "1": 4}}
    assert options["maxOffsetsPerTrigger"] == "500"
    unread_df = (
        FolderTopic(str(inputs.folder("topic_messages")))
        .retained(spark)
        .filter(is_unread({0: 17, 1: 4}))
    )
    assert (
        "Or(Not(EqualTo(topic_partition,0)),GreaterThanOrEqual(msg_offset,17))"
        in get_query_plan(unread_df)
    )


def message(number):
    value = json.dumps(
        {"bpm": number, "timestamp": str(NOON + timedelta(0, number))}
    ).encode()
    metadata = {
        "topic_partition": number % 3,
        "msg_offset": number // 3,
        "broker_ts": NOON + timedelta(0, number),
    }
    return metadata | {"msg_value": value}


def test_consumers_and_summaries_share_one_event_log(inputs):
    inputs.add("heart_events", {"id": 40, "bpm": 999})
    assert inputs.run(recent.stream_recent_summary).first().max_bpm == 999
    inputs.add("topic_messages", *map(message, range(60)))
    inputs.run(topic_jobs.stream_consume_to_log)

    inputs.add("heart_events", {"id": 41, "bpm": 888})
    inputs.add("topic_messages", *map(message, range(60, 90)))
    inputs.run(topic_jobs.stream_consume_to_log)
    inputs.add("topic_messages", *map(message, range(90, 210)))
    inputs.run(consumer.stream_resume_from_offsets)

    events = inputs.warehouse.heart_log().collect()
    assert sorted(row.id for row in events) == list(range(40, 252))
    assert sorted(row.bpm for row in events) == [*range(210), 888, 999]
    assert [row.bpm for row in inputs.run(recent_heart_events).collect()] == list(
        range(209, 109, -1)
    )
    last_run_df = inputs.run(sensor.sensor_summary_runs).filter("last_id = 251")
    for summary_df in (inputs.run(recent.stream_recent_summary), last_run_df):
        assert_rows_equal(
            summary_df.select("event_count", "avg_bpm", "min_bpm", "max_bpm"),
            [(100, 159.5, 110, 209)],
        )


def test_polling_tailing_and_replay_read_only_recent_log_files(inputs):
    inputs.add("heart_events", {"id": 40, "bpm": 999})
    inputs.add("topic_messages", *map(message, range(300)))
    event_log = inputs.warehouse.event_log
    messages_df = decode(inputs.warehouse.input("topic_messages"))
    for start_offset in range(0, 80, 20):
        event_log.append(
            messages_df.filter(
                messages_df.msg_offset.between(start_offset, start_offset + 19)
            )
        )
    inputs.run(sensor.sensor_summary_runs)
    assert inputs.run(recent_heart_events, count=241).collect()[-1].bpm == 999

    # Deliberately corrupt the oldest files so that any read from the start of the log fails.
    old_files = [*inputs.out_dir.glob("raw/heart_events/append-[12]/*.parquet")]
    for file in [*old_files, *inputs.folder("heart_events").glob("*.parquet")]:
        file.write_bytes(b"broken")
    event_log.append(messages_df.filter("msg_offset >= 59"))

    assert old_files and [
        row.bpm for row in inputs.run(recent_heart_events).collect()
    ] == list(range(299, 199, -1))
    last_run_df = inputs.run(sensor.sensor_summary_runs).filter("first_id = 281")
    assert_rows_equal(
        last_run_df.select("last_id", "event_count", "min_bpm", "max_bpm"),
        [(340, 100, 200, 299)],
    )


def test_summary_reports_error_until_corrupt_log_is_restored(inputs):
    inputs.add("heart_events", {"id": 1, "bpm": 60})
    inputs.run(recent.stream_recent_summary)
    inputs.add("heart_events", {"id": 2, "bpm": 70})
    file = inputs.folder("heart_events") / "0002.parquet"
    original_bytes = file.read_bytes()
    # Deliberately corrupt the file by truncating its Parquet footer.
    file.write_bytes(original_bytes[:-9])
    assert_rows_equal(
        inputs.run(recent.stream_recent_summary).select("status", "avg_bpm"),
        [("error", 60.0)],
    )
    file.write_bytes(original_bytes)
    assert_rows_equal(
        inputs.run(recent.stream_recent_summary).select("status", "avg_bpm"),
        [("ok", 65.0)],
    )
