"""Tests that valid JSON is parsed regardless of size or nesting depth, and that only objects count as records."""

import json
from datetime import date

import pytest

from dayweave.analytics import dashboard
from dayweave.plans import extracts, ingest
from dayweave.quality import monitors
from dayweave.quality.records import QUARANTINE_TABLE, quarantine_api_records
from dayweave.streaming import merges, messages
from tests.support import assert_rows_equal, at

LONG_NAME = "n" * 50_001
OVERSIZED_FIELDS = [
    '"long":' + "1" * 1_001,
    '"deep":' + "[" * 3_000 + "]" * 3_000,
    f'"{LONG_NAME}":true',
]


def make_response(response_id, feed, body, **overrides):
    return {
        "response_id": response_id,
        "feed": feed,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def test_messages_with_oversized_fields_are_accepted_unless_malformed(inputs):
    valid = [f'{{{field},"bpm":70}}' for field in OVERSIZED_FIELDS] + [
        json.dumps({"device_id": LONG_NAME, "bpm": 70})
    ]
    # Intentionally malformed: an invalid escape at the end of a long field name, and a missing closing bracket.
    invalid = [f'{{"{LONG_NAME}\\x":1}}', f"{{{OVERSIZED_FIELDS[1][:-1]}}}"]
    values = [text.encode() for text in valid + invalid]
    inputs.add(
        "topic_messages",
        *(
            {"msg_offset": offset, "msg_value": value}
            for offset, value in enumerate(values)
        ),
    )
    decoded_df = messages.decode(inputs.warehouse.input("topic_messages"))
    assert_rows_equal(
        messages.build_log_entries(decoded_df).select("bpm", "device_id"),
        [(70, None)] * 3 + [(70, LONG_NAME)],
    )
    assert_rows_equal(
        messages.get_rejected_messages(decoded_df).select("msg_offset", "reason"),
        [(4, "bad_json"), (5, "bad_json")],
    )


@pytest.mark.parametrize("neighbour", ["", ",5"], ids=["alone", "beside a misfit"])
def test_responses_with_oversized_fields_replace_existing_rows(inputs, neighbour):
    for subject_id, field in enumerate(OVERSIZED_FIELDS):
        inputs.add("subjects", {"subject_id": subject_id, "has_ring_token": True})
        inputs.add("raw_sleep", {"subject_id": subject_id, "id": "old"})
        body = f'{{"data":[{{{field},"id":"new"}}{neighbour}]}}'
        inputs.add(
            "api_responses",
            make_response(subject_id, "sleep", body, subject_id=subject_id),
        )
    loaded_df = inputs.run(ingest.ingest_sleep).select("subject_id", "id").dropna()
    assert_rows_equal(loaded_df, [(0, "new"), (1, "new"), (2, "new")])


def test_commit_date_is_extracted_from_documents_with_oversized_fields(inputs):
    commit_field = '"commit":{"committer":{"date":"2024-01-06T10:00:00Z"}}'
    inputs.add(
        "raw_commits",
        *({"detail_json": f"{{{field},{commit_field}}}"} for field in OVERSIZED_FIELDS),
    )
    assert_rows_equal(
        inputs.run(dashboard.commit_histogram_json), [(1, at("2024-01-06"), 3)]
    )


def test_schema_inference_keeps_records_with_oversized_numbers_or_field_names(inputs):
    inputs.add(
        "api_responses",
        make_response(
            1,
            "sleep",
            f'{{"data":[{{{OVERSIZED_FIELDS[0]},"id":"a"}},{{{OVERSIZED_FIELDS[2]},"id":"b"}}]}}',
        ),
    )
    assert_rows_equal(
        inputs.run(extracts.infer_raw_schemas).filter("column_path = 'id'"),
        [("sleep", "id", "string", 2, 2)],
    )


def test_schema_inference_truncates_only_field_names_over_limit(inputs):
    within_limit = [
        "a" * 10_001,
        "b" * 50_000,
        "é" * 50_000,
        "😀" * 25_000,
        "\n" * 30_000,
    ]
    over_limit = [LONG_NAME, "c" + "😀" * 25_000]
    record = dict.fromkeys(within_limit + over_limit, 1)
    inputs.add(
        "api_responses",
        make_response(1, "sleep", json.dumps({"data": [record]})),
        make_response(2, "weather", json.dumps(record, ensure_ascii=False)),
    )
    expected_names = within_limit + [name[:10_000] for name in over_limit]
    result_df = inputs.run(extracts.infer_raw_schemas).select("feed", "column_path")
    assert_rows_equal(
        result_df,
        [(feed, name) for feed in ("sleep", "weather") for name in expected_names],
    )


def test_quarantine_preserves_field_names_in_large_response(inputs):
    record = {"a" * 20_000: "😀😀🙂", "filler": "x" * 60_000}
    inputs.add(
        "api_responses",
        make_response(1, "sleep", json.dumps({"data": [record]}, ensure_ascii=False)),
    )
    inputs.run(quarantine_api_records)
    assert [
        json.loads(row.json) for row in inputs.stored(QUARANTINE_TABLE).collect()
    ] == [record]


def test_double_encoded_json_is_not_parsed_as_record(inputs):
    record = {"day": "2024-03-01", "steps": 5}
    encoded_record = json.dumps({"day": "2024-03-01", "steps": 9})
    push = {
        "type": "PushEvent",
        "payload": {
            "commits": [{"sha": "real", "message": '{"a": "b"}'}, '{"sha": "spelt"}']
        },
    }
    inputs.add("subjects", {"has_code_token": True, "code_user": "u"})
    inputs.add(
        "api_responses",
        make_response(1, "activity", json.dumps({"data": [record, encoded_record]})),
        make_response(2, "commits", json.dumps([push, json.dumps(push)])),
    )
    assert_rows_equal(
        inputs.run(merges.stream_activity_upsert).select("day", "steps"),
        [(date(2024, 3, 1), 5)],
    )
    assert_rows_equal(
        inputs.run(ingest.ingest_commits).select("sha", "message"),
        [("real", '{"a": "b"}'), (None, None)],
    )


def test_schema_drift_infers_types_from_json_tokens_and_counts_all_objects(inputs):
    records = [
        '{"a":1e400}',
        '{"a":{"k":1,"k":2}}',
        '{"a" : "1", "b\\":":null}',
        '{"a":""}',
        "{}",
    ]
    records += [f"{{{field}}}" for field in OVERSIZED_FIELDS]
    non_objects = [json.dumps('{"a":1}'), "null", "[{}]"]
    inputs.add(
        "api_responses",
        make_response(1, "sleep", f'{{"data":[{",".join(records + non_objects)}]}}'),
    )
    assert_rows_equal(
        inputs.run(monitors.response_schema_drift).select(
            "field", "json_type", "records", "share"
        ),
        [
            ("a", "number", 1, 0.125),
            ("a", "object", 1, 0.125),
            ("a", "string", 2, 0.25),
            ('b":', "null", 1, 0.125),
            ("long", "number", 1, 0.125),
            ("deep", "array", 1, 0.125),
            (LONG_NAME, "boolean", 1, 0.125),
        ],
    )
