"""Test that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from dayweave.jobs import all_jobs
from dayweave.sources.topic import FolderTopic, from_kafka_records
from dayweave.streaming import (
    consumer,
    episodes,
    joins,
    merges,
    messages,
    recent,
    sensor,
    topic_jobs,
    wear_sessions,
)
from dayweave.streaming.runner import Pace
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    fetch_sql_rows,
    stopped_after_append,
    stopped_after_commit,
    stopped_before_commit,
)

# Job name -> (streaming input tables, table whose commit triggers a simulated crash).
STREAMS = {
    "stream_consume_to_log": (["topic_messages"], None),
    "stream_rejected_messages": (["topic_messages"], None),
    "stream_running_totals": (["topic_messages"], topic_jobs.RUNNING_TOTALS_TABLE),
    "stream_publish_events": (["heart_events"], None),
    "stream_recent_summary": (["heart_events"], recent.RECENT_SUMMARY_TABLE),
    "stream_device_summary": (["heart_events"], recent.DEVICE_SUMMARIES_TABLE),
    "stream_dedup_events": (["heart_events"], merges.CLEAN_EVENTS_TABLE),
    "stream_heart_windows": (["heart_events"], merges.HEART_WINDOWS_TABLE),
    "stream_wear_sessions": (["heart_events"], wear_sessions.SESSIONS_TABLE),
    "stream_elevated_episodes": (
        ["heart_events"],
        f"{episodes.EPISODES_TABLE}_readings",
    ),
    "stream_resting_rate_alerts": (["heart_events"], None),
    "stream_push_heart_rate": (
        ["heart_events", "account_events"],
        f"{joins.PUSH_RATES_TABLE}_readings",
    ),
    "stream_activity_upsert": (["api_responses"], merges.CURRENT_ACTIVITY_TABLE),
}
ONE_FILE_PER_BATCH = Pace(batch_limit=1)


def beats(*minute_offsets, bpm=150, start="2024-01-01 23:50"):
    timestamps = [at(start) + timedelta(minutes=offset) for offset in minute_offsets]
    return [
        {"id": 1, "device_id": "d", "event_ts": event_ts, "bpm": bpm}
        for event_ts in timestamps
    ]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    inputs, odd_rows, name
):
    job, (source_tables, crash_table) = all_jobs()[name], STREAMS[name]
    for table in odd_rows.keys() - set(source_tables):
        inputs.add(table, *odd_rows[table])

    def add_batch(batch_index):
        for table in source_tables:
            inputs.add(
                table,
                *random.Random(0).sample(odd_rows[table], len(odd_rows[table]))[
                    batch_index::3
                ],
            )

    add_batch(0)
    inputs.run(job)
    add_batch(1)
    if crash_table:
        with stopped_after_commit(inputs.warehouse.table(crash_table)):
            inputs.run(job)
    add_batch(2)
    inputs.run(job, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(inputs.run(job), inputs.data_dir, name)


def test_late_event_merges_sessions_across_midnight(inputs):
    inputs.add("heart_events", *beats(3, 7, 17))
    assert inputs.run(wear_sessions.stream_wear_sessions).count() == 2
    inputs.add("heart_events", *beats(12))
    merged_session = ("d", at("2024-01-01 23:53"), at("2024-01-02 00:07"), 4, 150.0)
    assert_rows_equal(inputs.run(wear_sessions.stream_wear_sessions), [merged_session])


def test_late_readings_create_and_split_multi_day_episodes(inputs):
    def compute_episode_lengths():
        return sorted(
            row.readings
            for row in inputs.run(episodes.stream_elevated_episodes).collect()
        )

    inputs.add("heart_events", *beats(3, 5, 7, 9))
    assert compute_episode_lengths() == []
    inputs.add("heart_events", *beats(*range(11, 4001, 2)))
    assert compute_episode_lengths() == [1999]
    inputs.add("heart_events", *beats(2000, bpm=120))
    assert compute_episode_lengths() == [999, 1000]
    inputs.add("heart_events", *beats(10, bpm=80))
    assert compute_episode_lengths() == [995, 1000]


def test_late_reading_updates_previous_day_push_heart_rate(inputs):
    inputs.add("subjects", {"device_id": "d"})
    inputs.add(
        "account_events",
        {
            "event_id": 1,
            "event_type": "PushEvent",
            "created_at": "2024-01-01T23:50:00Z",
        },
    )
    assert inputs.run(joins.stream_push_heart_rate).first().readings == 0
    inputs.add("heart_events", *beats(15, 15.01))
    assert inputs.run(joins.stream_push_heart_rate).first().readings == 1


def test_consumer_writes_to_log_dir_with_ids_and_ingestion_timestamps(
    spark, odd_inputs, tmp_path
):
    topic = FolderTopic(str(odd_inputs.folder("topic_messages")))
    log_dir = str(tmp_path / "log")
    started_at = datetime.now(UTC).replace(tzinfo=None)
    topic_jobs.stream_consume_to_log(
        spark, str(tmp_path / "unused"), topic=topic, log_dir=log_dir
    )
    entries = (
        spark.read.parquet(log_dir)
        .filter("topic_partition = 0")
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.id for row in entries] == sorted({row.id for row in entries})
    assert all(
        timedelta(0) <= row.ingested_at - started_at < timedelta(minutes=5)
        for row in entries
    )


def test_recent_summary_reads_log_from_single_partition_topic(spark, inputs, tmp_path):
    live_dir = tmp_path / "live"
    for offset, bpm in enumerate([60, 71]):
        inputs.add(
            "topic_messages",
            {"msg_offset": offset, "msg_value": json.dumps({"bpm": bpm}).encode()},
        )
        inputs.run(
            topic_jobs.stream_consume_to_log,
            log_dir=str(live_dir / "heart_events.parquet"),
        )
        summary = recent.stream_recent_summary(
            spark, str(live_dir), str(inputs.out_dir)
        ).first()
    assert (summary.event_count, summary.avg_bpm) == (2, 65.5)


def test_published_messages_decode_to_source_events(odd_inputs):
    messages_df = odd_inputs.run(topic_jobs.stream_publish_events)
    decoded_df = messages.decode(
        messages_df.select(col("message").cast("binary").alias("msg_value"))
    ).filter("accepted")
    events_df = odd_inputs.warehouse.input("heart_events")
    assert_rows_equal(
        decoded_df.select(messages.EVENT_FIELDS),
        events_df.select(messages.EVENT_FIELDS).collect(),
    )
    assert all(len(json.loads(row.message)) == 4 for row in messages_df.collect())


def test_consumer_replays_events_published_to_folder_topic(odd_inputs, tmp_path):
    topic = FolderTopic(str(tmp_path / "replay"))
    odd_inputs.run(topic_jobs.stream_publish_events, topic=topic)
    replayed_df = odd_inputs.run(topic_jobs.stream_consume_to_log, topic=topic).drop(
        "topic_partition"
    )
    assert_rows_equal(
        replayed_df,
        odd_inputs.warehouse.input("heart_events").drop("ingested_at").collect(),
    )


def test_converts_kafka_records_to_message_schema(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, timestamp_seconds(60) AS timestamp, X'7B7D' AS value"
    )
    assert_rows_equal(
        from_kafka_records(kafka_df), [(3, 7, at("1970-01-01 00:01"), b"{}")]
    )


def test_consumer_group_recovers_from_crash_between_event_write_and_offset_commit(
    inputs, odd_rows
):
    job = consumer.stream_resume_from_offsets
    group = consumer.GroupConsumer(inputs.warehouse, "log_writer")
    inputs.add("consumer_offsets", *odd_rows["consumer_offsets"])
    for batch_index in range(3):
        inputs.add("topic_messages", *odd_rows["topic_messages"][batch_index::3])
    with stopped_before_commit(group.offsets):
        inputs.run(job, pace=Pace(batch_limit=2))
    assert not group.events.consumed().isEmpty()

    for _ in range(2):
        report_df = inputs.run(job, pace=ONE_FILE_PER_BATCH)
        assert_matches_sql(report_df, inputs.data_dir, job.__name__)
        assert (
            group.events.consumed().count()
            == report_df.agg(F.sum("appended")).first()[0]
        )
    end_offsets = (
        report_df.filter("consumed > 0")
        .select("topic_partition", "end_offset")
        .collect()
    )
    assert_rows_equal(
        group.offsets.read().select("topic_partition", "next_offset"), end_offsets
    )


def test_consumer_reports_progress_while_catching_up(inputs, odd_rows):
    for batch_index in range(6):
        inputs.add(
            "topic_messages",
            *odd_rows["topic_messages"][50 * batch_index : 50 * (batch_index + 1)],
        )

    reports = inputs.run(
        consumer.stream_live_progress, pace=ONE_FILE_PER_BATCH, report_seconds=0.05
    ).collect()

    accepted_rows = sorted(
        fetch_sql_rows(inputs.data_dir, "stream_consume_to_log"), key=lambda row: row[1]
    )
    last_bpm = [bpm for *_, bpm, _ in accepted_rows if bpm is not None][-1]
    assert reports[0].lag > 0
    assert [row.consumed_total for row in reports] == sorted(
        row.consumed_total for row in reports
    )
    assert tuple(reports[-1]) == (len(reports), 300, len(accepted_rows), 0, last_bpm)


def test_running_stream_refreshes_summary_until_stopped(spark, inputs):
    table = inputs.warehouse.table(recent.RECENT_SUMMARY_TABLE)

    def wait_for_status(status):
        deadline = time.monotonic() + 120
        while not (table.exists() and table.read().first().status == status):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inputs.run, recent.stream_recent_summary, pace=Pace(every_seconds=1)
        )
        try:
            wait_for_status("empty")
            inputs.add("heart_events", *beats(0))
            wait_for_status("ok")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert future.result().first().event_count == 1
    assert datetime.now(UTC) - datetime.fromisoformat(
        table.read().first().computed_at
    ) < timedelta(minutes=5)


def test_missing_or_empty_log_does_not_raise(spark, tmp_path):
    assert (
        recent.stream_recent_summary(spark, str(tmp_path)).first().status == "no_data"
    )
    assert sensor.sensor_summary_runs(spark, str(tmp_path)).isEmpty()
    (tmp_path / "heart_events.parquet").mkdir()
    assert recent.stream_recent_summary(spark, str(tmp_path)).first().status == "empty"


def test_sensor_resumes_from_cursor(inputs):
    events = [
        {
            "id": 3 * n + 1,
            "bpm": n * 7 % 90,
            "ingested_at": at("2024-01-01") + timedelta(seconds=n + 1),
        }
        for n in range(330)
    ]
    for batch in (events[:150], events[150:180], [], events[180:]):
        inputs.add("heart_events", *batch)
        runs_df = inputs.run(sensor.sensor_summary_runs)
    assert_matches_sql(runs_df, inputs.data_dir, "sensor_summary_runs")

    inputs.add("heart_events", {"id": 5000, "ingested_at": at("2024-01-01")})
    late_event_run = (
        inputs.run(sensor.sensor_summary_runs).orderBy(desc("poll_at")).first()
    )
    assert (late_event_run.poll_at, late_event_run.run_key) == (
        at("2024-01-01 00:06"),
        "streaming-5000",
    )


def test_sensor_handles_out_of_order_ids_in_high_volume_log(inputs):
    rng = random.Random(8)
    # IDs 700 to 999 (except 850) and a few random others are ingested after higher IDs.
    delays = [
        90 if 700 <= n < 1000 and n != 850 else rng.choice([0] * 20 + [40])
        for n in range(3000)
    ]
    times = [
        at("2024-01-01") + timedelta(seconds=n / 20 + delay)
        for n, delay in enumerate(delays)
    ]
    inputs.add(
        "heart_events",
        *(
            {"id": n, "bpm": rng.randrange(999), "ingested_at": times[n]}
            for n in range(3000)
        ),
    )
    assert_matches_sql(
        inputs.run(sensor.sensor_summary_runs), inputs.data_dir, "sensor_summary_runs"
    )


def test_sensor_detects_events_consumed_from_topic(inputs, odd_rows):
    inputs.add("heart_events", {"id": 40})
    inputs.run(sensor.sensor_summary_runs)
    for batch_index in range(2):
        inputs.add(
            "topic_messages",
            *odd_rows["topic_messages"][150 * batch_index : 150 * (batch_index + 1)],
        )
        with stopped_after_append(inputs.warehouse.event_log):
            inputs.run(topic_jobs.stream_extend_heart_log)
    appended_df = inputs.run(topic_jobs.stream_extend_heart_log)
    assert_matches_sql(appended_df, inputs.data_dir, "stream_extend_heart_log")

    last_run = inputs.run(sensor.sensor_summary_runs).orderBy(desc("poll_at")).first()
    assert (last_run.last_id, last_run.event_count) == (40 + appended_df.count(), 100)
