"""Explicit schemas for the API records and input tables.

Source values are read as strings, so invalid values are handled in staging rather than by the reader.
"""

SLEEP_RECORD = """
    id string, day string,
    total_sleep_duration string, rem_sleep_duration string,
    deep_sleep_duration string, light_sleep_duration string,
    efficiency string, lowest_heart_rate string, average_heart_rate string,
    readiness struct<score: string>
"""

ACTIVITY_RECORD = """
    id string, day string, score string, active_calories string, total_calories string,
    steps string, equivalent_walking_distance string, sedentary_time string
"""

WEATHER_RECORD = """
    dt string,
    main struct<temp: string, feels_like: string, humidity: string, pressure: string>,
    wind struct<speed: string>,
    weather array<struct<main: string, description: string>>,
    clouds struct<`all`: string>
"""

COMMIT_RECORD = """
    repo string, sha string, message string, author_name string, author_email string,
    url string, pushed_at string, detail_json string
"""

PUSHED_COMMIT = "struct<sha: string, message: string, url: string, author: struct<name: string, email: string>>"

HEART_MESSAGE = "`timestamp` string, event_type string, bpm string, device_id string"

MESSAGE_KEY = ["topic_partition", "msg_offset"]
EVENT_FIELDS = ["event_ts", "event_type", "bpm", "device_id"]

RECORD_SCHEMAS = {
    "sleep": SLEEP_RECORD,
    "activity": ACTIVITY_RECORD,
    "weather": WEATHER_RECORD,
    "commits": COMMIT_RECORD,
}

INPUT_TABLES = {
    **{
        f"raw_{feed}": f"subject_id bigint, {record_schema}, loaded_at timestamp_ntz"
        for feed, record_schema in RECORD_SCHEMAS.items()
    },
    "subjects": """
        subject_id bigint, device_id string, has_ring_token boolean, has_code_token boolean,
        code_user string, weather_setting string, lat double, lon double
    """,
    "api_responses": """
        response_id bigint, subject_id bigint, feed string, fetched_at timestamp_ntz,
        http_status int, body string
    """,
    "account_events": f"""
        event_id bigint, subject_id bigint, event_type string, created_at string,
        repo struct<name: string>, payload struct<commits: array<{PUSHED_COMMIT}>>
    """,
    "heart_events": """
        id bigint, event_ts timestamp_ntz, event_type string, bpm int, device_id string,
        ingested_at timestamp_ntz
    """,
    "topic_messages": "topic_partition bigint, msg_offset bigint, broker_ts timestamp_ntz, msg_value binary",
    "consumer_offsets": """
        topic_partition bigint, group_name string, next_offset bigint, committed_at timestamp_ntz
    """,
    "expectation_rules": """
        rule_id bigint, suite string, feed string, kind string, measure string,
        min_value double, max_value double, mostly double
    """,
}
