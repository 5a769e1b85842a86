"""Generate small input tables with many ties, nulls, duplicates and boundary values.

All data, including the malformed JSON, email addresses and URLs, is synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from typing import Any

from dayweave.functions.times import EPOCH, MICROSECOND
from tests.support import at

Row = dict[str, Any]

_INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "12,5",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "1e999",
    "--",
    "1 2",
    ".",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2024-02-30T10:00:00Z",
    "2024-03-01",
    "2024-03-01T24:00:00Z",
]
_DEVICES = ["shared", "shared", "shared", "b", "B", "", "unlisted", None]
_FIRST_DAY = date(2024, 2, 10)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def build(self) -> dict[str, list[Row]]:
        return {
            "subjects": self._subjects(),
            "raw_sleep": self._raw(self._sleep_record, 500),
            "raw_activity": self._raw(self._activity_record, 250),
            "raw_weather": self._raw(self._weather_record, 200),
            "raw_commits": self._raw(self._commit_record, 250),
            "api_responses": [self._response(index) for index in range(160)],
            "account_events": self._repeated(
                [self._archived_event(event_id) for event_id in range(120)]
            ),
            "heart_events": self._heart_events(),
            "topic_messages": [self._message(index) for index in range(300)],
            "consumer_offsets": self._repeated(
                [self._offset_commit() for _ in range(25)]
            ),
            "expectation_rules": [self._rule(rule_id) for rule_id in range(60)],
        }

    def _mostly(self, typical_value: Any, edge_cases: list[Any]) -> Any:
        return typical_value if self._random.random() < 0.85 else self._pick(edge_cases)

    def _repeated(self, rows: list[Row]) -> list[Row]:
        return rows + self._random.sample(rows, len(rows) // 8)

    def _subject(self) -> int:
        return self._pick([1, 1, 1, 1, 2, 2, 3, 4, 5, 99])

    def _day(self) -> date:
        return _FIRST_DAY + timedelta(self._random.randrange(27))

    def _midnight(self) -> datetime:
        return datetime.combine(self._day(), datetime.min.time())

    def _measure(self, *values: float) -> str | None:
        value = self._pick(values)
        return self._mostly(
            self._pick([f"{value}", f"{value}", f" {value} ", f"{value:+e}"]),
            _INVALID_NUMBERS,
        )

    def _time_text(self, timestamp: datetime) -> str | None:
        suffix = self._pick(["Z", "Z", "", "-05:00", "+0530", "+09"])
        return self._mostly(
            timestamp.isoformat(self._pick("T ")) + suffix, _INVALID_TIMESTAMPS
        )

    def _subjects(self) -> list[Row]:
        columns = [
            "subject_id",
            "device_id",
            "has_ring_token",
            "has_code_token",
            "code_user",
            "weather_setting",
            "lat",
        ]
        rows = [
            (1, "shared", True, True, "one", "on", 1.0),
            (2, "shared", True, True, "", " None ", 1.0),
            (3, "b", None, True, " ", " ", 0.0),
            (4, None, False, None, "four", "on", None),
            (5, "", True, True, None, None, 1.0),
            (6, "silent", True, False, "six", "SKIP", 1.0),
        ]
        return [dict(zip(columns, values), lon=2.0) for values in rows]

    def _raw(self, make_record: Any, count: int) -> list[Row]:
        load_times = [
            at("2024-02-20 00:30"),
            at("2024-03-01") - MICROSECOND,
            at("2024-03-01"),
            at("2024-03-06 00:30"),
        ]
        rows = [
            make_record()
            | {"subject_id": self._subject(), "loaded_at": self._pick(load_times)}
            for _ in range(count)
        ]
        return self._repeated(rows)

    def _record_key(self) -> Row:
        record_id = self._mostly(
            f"r{self._random.randrange(40)}", [None, "", "R1", "r1 ", "é", "😀"]
        )
        return {
            "id": record_id,
            "day": self._mostly(str(self._day()), [None, str(self._day())]),
        }

    def _sleep_record(self) -> Row:
        return self._record_key() | {
            "total_sleep_duration": self._measure(
                3599, 3600, 21600, 21600, 25200, 27000.5, 28800, 86400, 86401, -1
            ),
            "rem_sleep_duration": self._measure(0, 5400),
            "deep_sleep_duration": self._measure(3600, 4000.25),
            "light_sleep_duration": self._measure(12000, 15000),
            "efficiency": self._measure(0, 61, 79.5, 80, 88, 93, 100, 100.5, -0.5),
            "lowest_heart_rate": self._measure(29, 30, 48, 52, 55.5, 61, 120, 121),
            "average_heart_rate": self._measure(39, 58.25, 64, 71),
            "readiness": self._mostly(
                {"score": self._measure(0, 55, 72, 90, 100, 101)}, [None]
            ),
        }

    def _activity_record(self) -> Row:
        return self._record_key() | {
            "score": self._measure(-0.5, -0.4, 0, 70.5, 85, 100, 100.4, 100.5),
            "active_calories": self._measure(0, 450, 10001),
            "total_calories": self._measure(1800, 2400),
            "steps": self._measure(
                0,
                4000,
                4000,
                7500.5,
                12000,
                100000,
                100000.25,
                2147483647,
                2147483647.5,
            ),
            "equivalent_walking_distance": self._measure(
                3000, -2147483648, -2147483649
            ),
            "sedentary_time": self._measure(30000, 86401),
        }

    def _weather_record(self) -> Row:
        unix_ts = int((self._midnight() - EPOCH).total_seconds()) + self._pick(
            [0, 0, 600, 43200, 85800, 86399]
        )
        main = {
            name: self._measure(50, 900, 1084)
            for name in ("feels_like", "humidity", "pressure")
        }
        conditions = [
            {"main": self._pick(["Rain", "rain", "Clear", None]), "description": "x"},
            {"main": "Mist"},
        ]
        return {
            "dt": self._mostly(
                self._pick([f"{unix_ts}", f"{unix_ts}.5", f" {unix_ts}.4"]),
                [*_INVALID_NUMBERS, "1e15"],
            ),
            "main": self._mostly(
                main | {"temp": self._measure(199, 200, 275, 279.99, 280, 280, 340)},
                [None],
            ),
            "wind": self._mostly({"speed": self._measure(0, 3.5, 201)}, [None]),
            "weather": self._mostly(conditions, [None, [], [None, {"main": "Fog"}]]),
            "clouds": self._mostly({"all": self._measure(0, 100)}, [None]),
        }

    def _author(self) -> Row:
        author_id = self._random.randrange(14)
        return {
            "name": self._mostly(
                f"Zoé {author_id - author_id % 3}", [None, "", f" ZOÉ {author_id} "]
            ),
            "email": self._mostly(
                f"p{author_id}@mail.example", [None, " ", f" P{author_id}@Mail.example"]
            ),
        }

    def _commit(self) -> Row:
        return {
            "sha": self._mostly(f"c{self._random.randrange(90)}", [None, "", "C1"]),
            "message": self._pick(
                ["Fix", "fix", None, 'Say "hi"\n\tand \\ leave', "Größe ♥ 😀", "ﬀ"]
            ),
            "url": self._pick([None, "https://code.example/c"]),
        }

    def _commit_record(self) -> Row:
        time_offset = timedelta(hours=self._pick([0, 4, 12, 22])) - self._pick(
            [timedelta(0), MICROSECOND]
        )
        pushed_at = self._mostly(
            self._midnight() + time_offset,
            [at("2024-03-09"), at("2024-03-09") + MICROSECOND],
        )
        detail = json.dumps(
            {"commit": {"committer": {"date": f"{self._day()}T23:30:00-05:00"}}}
        )
        return self._commit() | {
            **{f"author_{field}": value for field, value in self._author().items()},
            "repo": self._pick(["a/x", "A/y", None]),
            "pushed_at": self._time_text(pushed_at),
            "detail_json": self._pick(
                [
                    detail,
                    detail,
                    None,
                    "{}",
                    detail[:-1],
                    detail + "x",
                    '{"commit": null}',
                ]
            ),
        }

    def _worn_at(self) -> datetime:
        """Return a timestamp near one of four midnights, usually minute-aligned so exact 2, 5 and 15 minute gaps are common."""
        minutes = self._random.randrange(4) * 24 * 60 + self._random.randrange(-40, 40)
        return (
            at("2024-02-28")
            + timedelta(minutes=minutes)
            + self._mostly(0, [-1, 1]) * MICROSECOND
        )

    def _event(self) -> Row:
        commits = [
            self._commit() | {"author": self._mostly(self._author(), [None])}
            for _ in range(2)
        ]
        return {
            "type": self._mostly("PushEvent", ["pushevent", "WatchEvent", None]),
            "created_at": self._time_text(self._worn_at()),
            "repo": self._pick([{"name": "a/x"}, {"name": None}, None]),
            "payload": self._mostly(
                {"commits": commits}, [None, {"commits": None}, {"commits": [None]}]
            ),
        }

    def _archived_event(self, event_id: int) -> Row:
        event = self._event()
        return event | {
            "event_id": event_id,
            "subject_id": self._subject(),
            "event_type": event["type"],
        }

    def _response(self, index: int) -> Row:
        feed = self._pick(["sleep", "activity", "weather", "commits"])
        if feed == "weather":
            body = self._weather_record()
        elif feed == "commits":
            body = [
                self._mostly(self._event(), [5, None])
                for _ in range(self._random.randrange(4))
            ]
        else:
            make_record = (
                self._sleep_record if feed == "sleep" else self._activity_record
            )
            extra_field = {
                self._pick(["kind", "Efficiency", "a.b"]): self._pick(
                    [1, 2.5, True, None, [1], {"x": 1}]
                )
            }
            records = [
                self._mostly(
                    make_record() | extra_field, [7, None, {}, [1], {"steps": 1e3}]
                )
                for _ in range(4)
            ]
            body = self._mostly(
                {"data": records},
                [{}, {"data": None}, {"data": "none"}, {"data": {"id": "x"}}],
            )
        text = json.dumps(
            body, indent=self._pick([None, 1]), ensure_ascii=self._pick([True, False])
        )
        return {
            "response_id": index * 37 % 1000,
            "subject_id": self._subject(),
            "feed": self._mostly(feed, [feed, feed.upper()]),
            "fetched_at": at("2024-03-06 00:30")
            + timedelta(hours=self._pick([0, 24, 24, 25, 48])),
            "http_status": self._mostly(200, [399, 400, 503, None]),
            "body": self._mostly(
                text,
                [None, "", "<html>", text[:-1], text + " x", f"{text},{text}", "null"],
            ),
        }

    def _heart_events(self) -> list[Row]:
        event_id, rows = -3, []
        for index in range(1500):
            event_id += self._mostly(1, [2, 10**12])
            event_ts = self._mostly(
                self._worn_at(), [None, self._worn_at(), at("1969-12-31 23:59:59.5")]
            )
            offset_seconds = self._mostly(index, [index - 90, index + 45]) // 5 * 15
            rows.append(
                {
                    "id": event_id,
                    "event_ts": event_ts,
                    "event_type": self._mostly(
                        "heart_rate_sample", [None, "", 'odd "type"\n']
                    ),
                    "bpm": self._mostly(
                        self._pick([121, 140, 220]),
                        [None, -1, 29, 30, 60, 104, 120, 221],
                    ),
                    "device_id": self._pick(_DEVICES),
                    "ingested_at": at("2024-02-28 23:30")
                    + timedelta(seconds=offset_seconds),
                }
            )
        return rows

    def _message(self, index: int) -> Row:
        fields = {
            "timestamp": self._mostly(
                self._time_text(self._worn_at()), [1709000000, ["x"]]
            ),
            "event_type": self._pick(["heart_rate_sample", None, 5, "Größe"]),
            "bpm": self._mostly(
                self._pick([70, 70.5, -0.5, "81", " 1e2 ", None]),
                ["", "fast", True, [1], 2**31],
            ),
            "device_id": self._pick(_DEVICES),
            "BPM": {"bpm": "nested"},
        }
        payload = json.dumps(
            dict(self._random.sample(sorted(fields.items()), 4)), ensure_ascii=False
        ).encode()
        malformed = [
            None,
            b"",
            b"{}",
            b"null",
            b"7",
            b"[" + payload + b"]",
            payload[:-1],
            payload + b"}",
            b"\xff" + payload,
        ]
        return {
            "topic_partition": index % 4,
            "msg_offset": 2**33 + index,
            "broker_ts": at("2024-03-06") + timedelta(seconds=index),
            "msg_value": (
                b"ping"
                if index % 4 == 3
                else self._mostly(payload, [*malformed, payload.replace(b'"', b"'")])
            ),
        }

    def _offset_commit(self) -> Row:
        return {
            "topic_partition": self._random.randrange(6),
            "group_name": self._pick(["log_writer", "log_writer", "alerts"]),
            "next_offset": self._pick(
                [None, 5, 2**33 + 100, 2**33 + 150, 2**33 + 297, 2**34]
            ),
            "committed_at": at("2024-03-06")
            + timedelta(hours=self._random.randrange(3)),
        }

    def _rule(self, rule_id: int) -> Row:
        feed, measure = self._pick([("sleep", "efficiency"), ("activity", "steps")])
        return {
            "rule_id": rule_id,
            "suite": f"suite {rule_id // 2}",
            "feed": self._mostly(feed, [None, "Sleep", "weather"]),
            "kind": self._mostly(
                self._pick(["exists", "not_null", "between", "between"]),
                [None, "rising"],
            ),
            "measure": self._mostly(
                measure, [None, "id", "day", "readiness", "score", "Steps"]
            ),
            "min_value": self._pick([None, 0.0, 80.0]),
            "max_value": self._pick([None, 61.0, 100000.0]),
            "mostly": self._pick([None, 0.0, 0.5]),
        }
