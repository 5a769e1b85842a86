"""Tests for numeric, timestamp and JSON parsing and other column expressions."""

import json
import math
import random
import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from dayweave.functions import parsing
from dayweave.functions.json_text import classify_json
from dayweave.functions.statistics import pearson, t_test_p_value
from dayweave.functions.times import format_iso_utc, time_bucket
from dayweave.sources.frames import create_local_df
from dayweave.streaming.messages import decode
from tests.support import at, settings

PARSER_CASES = {
    parsing.number: {
        "12": 12.0,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "2.7E4": 27000.0,
        "1e-999": 0.0,
        "9" * 25: 1e25,
        **dict.fromkeys(
            [
                None,
                "",
                " ",
                "n/a",
                "12,5",
                "null",
                "NaN",
                "-Infinity",
                "1e999",
                "1d",
                "1f",
                "0x1p3",
            ]
        ),
        **dict.fromkeys(["1 2", "--1", "-", "e5", "1e", ".", "1\n", "\t1", "١٢"]),
    },
    parsing.integer: {
        "70.5": 71,
        "40.5": 41,
        "-0.5": -1,
        "0.49999999999999994": 0,
        "1e2": 100,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        **dict.fromkeys([None, "2147483647.5", "-2147483648.5", "1e300", "x"]),
    },
    parsing.epoch_time: {
        "1704542400": at("2024-01-06 12:00"),
        "-0.5": at("1969-12-31 23:59:59"),
        "253402300799": at("9999-12-31 23:59:59"),
        "-62135596800": at("0001-01-01"),
        **dict.fromkeys([None, "253402300799.5", "-62135596801", "1e300", "soon"]),
    },
    parsing.epoch_date: {
        "86399": date(1970, 1, 1),
        "86399.5": date(1970, 1, 2),
        "-1": date(1969, 12, 31),
        "x": None,
    },
    parsing.wall_time: {
        "2024-01-06T23:30:00-05:00": at("2024-01-06 23:30"),
        "2024-01-06 23:30:00.1234567": at("2024-01-06 23:30:00.123456"),
        "2023-10-01T02:30:00Z": at("2023-10-01 02:30"),
        **dict.fromkeys(
            [
                None,
                "",
                "2024",
                "2024-01-06",
                "2024-02-30T00:00:00Z",
                "2024-01-06T24:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "0000-01-01T00:00:00",
                "2024-01-06T10:00:00 soon",
                "2024-01-06T10:00:00Z\n",
            ]
        ),
    },
    parsing.utc_time: {
        "2024-01-06T23:30:00-05:00": at("2024-01-07 04:30"),
        "2024-01-06T00:00:00.25+0530": at("2024-01-05 18:30:00.25"),
        "2024-01-06T00:00:00-00:30": at("2024-01-06 00:30"),
        "2024-01-06T09:00:00+09": at("2024-01-06"),
        "2024-01-06 09:00:00": at("2024-01-06 09:00"),
        "2024-01-06T09:00:00Z": at("2024-01-06 09:00"),
        **dict.fromkeys([None, "1709000000", "2024-01-06T09:00:00+25:00"]),
    },
    parsing.strict_date: {"2024-02-29": date(2024, 2, 29), None: None},
}


def evaluate_column(spark, values, column, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_expected_values(spark, reader, ansi):
    cases = PARSER_CASES[reader]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(zip(cases, evaluate_column(spark, cases, expr(reader("value")))))
            == cases
        )


@pytest.mark.parametrize(
    "text",
    [
        "bad",
        "",
        "2024-03",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05T10:00:00",
        " 2024-1-05",
        "2024-01-5 ",
        "0000-01-05",
    ],
)
def test_strict_date_raises_on_malformed_input(spark, text):
    with pytest.raises(PySparkException, match="Malformed day"):
        evaluate_column(spark, [text], expr(parsing.strict_date("value")))


def add_typos(*texts: str) -> list[str]:
    """Return the inputs plus fuzzed variants with up to three characters inserted, replaced or deleted."""
    rng, variants = random.Random(9), set(texts)
    while len(variants) < 20_000:
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "", *"0119-+:. \tTZdefpxé"])
                + text[pos + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def test_numeric_parsers_match_decimal_grammar(spark):
    texts = add_typos("7", "27000", "61.5", "-1e3", "0x1p3")
    decimal_re = re.compile(r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *")
    numbers = [
        (
            float(text)
            if decimal_re.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    assert evaluate_column(spark, texts, expr(parsing.number("value"))) == numbers
    rounded = [
        number and math.copysign(math.floor(abs(number) + 0.5), number)
        for number in numbers
    ]
    integers = [
        value if value is not None and -(2**31) <= value < 2**31 else None
        for value in rounded
    ]
    assert evaluate_column(spark, texts, expr(parsing.integer("value"))) == integers


def test_timestamp_parser_matches_iso_grammar(spark):
    iso_re = re.compile(
        r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?)(Z|[-+]([01]\d|2[0-3])(:?[0-5]\d)?)?"
    )

    def parse_iso(text):
        try:
            return (match := iso_re.fullmatch(text)) and at(match[1])
        except ValueError:
            return None

    texts = add_typos(
        "2024-01-06T10:20:30Z", "2024-11-16 01:02:03.5Z", "2024-01-06T10:20:30+01:00"
    )
    assert evaluate_column(spark, texts, expr(parsing.wall_time("value"))) == [
        parse_iso(text) for text in texts
    ]


def make_corrupted_json() -> list[str]:
    """Return valid JSON samples, edge cases and variants fuzzed with random character edits."""
    rng = random.Random(3)
    unicode_json = '{"timestamp": "t", "event_type": "é", "bpm": 70, "device_id": "d"}'
    ascii_json = unicode_json.replace("é", "e")
    nested_json = '{"device_id": "x\\n", "b": 1.5, "c": [true, {"device_id": null}]}'
    valid = [unicode_json, ascii_json, ascii_json.replace(" ", ""), nested_json]
    valid += ['{"device_id":"1","device_id":"2"}', "[1, {}]", '"text"', "-0.5", "{}"]
    texts = [
        *valid,
        "",
        " \n{}\t",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
        "{},{}",
        "{}]",
        '{"a":"b\n}',
        "\ufeff{}",
    ]
    for _ in range(5000):
        text = rng.choice(valid)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"\\\n 01e-'])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


def parse_strict_json(text: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


def test_json_parsing_matches_strict_parser(spark):
    texts = make_corrupted_json()
    messages_df = create_local_df(
        spark,
        [(text, text.encode()) for text in texts],
        "sent string, msg_value binary",
    )
    for text, json_type, fields in (
        decode(messages_df)
        .select("sent", classify_json(col("sent")), "fields")
        .collect()
    ):
        parsed = parse_strict_json(text)
        assert json_type == (
            {dict: "object", list: "array"}.get(type(parsed[0]), "scalar")
            if parsed
            else None
        ), text
        assert (fields is not None) == (json_type == "object"), text
        for name, value in (fields.asDict() if fields else {}).items():
            expected = parsed[0].get(name)
            assert (
                value if isinstance(expected, str | None) else json.loads(value)
            ) == expected, text


def test_format_iso_utc_always_has_six_fractional_digits(spark):
    # The first timestamp falls in a DST gap in the session time zone.
    timestamps = [at("2023-10-01 02:30"), at("2024-01-05 07:08:09.12"), None]
    assert evaluate_column(
        spark, timestamps, format_iso_utc(col("value")), "timestamp_ntz"
    ) == [
        "2023-10-01T02:30:00.000000Z",
        "2024-01-05T07:08:09.120000Z",
        None,
    ]


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    timestamps = [
        at("1970-01-01") + timedelta(seconds=seconds)
        for seconds in (-30, -0.5, 29.999999, 30)
    ]
    assert evaluate_column(
        spark, timestamps, time_bucket("value", timedelta(seconds=30)), "timestamp_ntz"
    ) == [-1, -1, 0, 1]


def test_p_values_match_numerical_integration_of_t_density(spark):
    cases = [
        (t, dof) for t in (0.0, -0.7, 2.0, 12.7) for dof in (1, 2, 3, 4, 11, 30, 201)
    ]
    df = create_local_df(spark, cases, "t double, freedom bigint")
    for t, dof, p in df.withColumn(
        "p", t_test_p_value(col("t"), col("freedom"))
    ).collect():
        grid = np.linspace(0, abs(t), 200_001)
        norm_const = math.exp(
            math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        ) / math.sqrt(dof * math.pi)
        density = norm_const * (1 + grid**2 / dof) ** (-(dof + 1) / 2)
        assert p == pytest.approx(1 - 2 * np.trapezoid(density, grid), abs=1e-8)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (9, None)], pytest.approx(1)),
        ([(1, 2), (2, 4), (None, 6)], None),
        ([(0.1, 1), (0.1, 2), (0.1, 3), (5, None)], None),
    ],
)
def test_pearson_requires_three_complete_pairs_and_nonzero_variance(
    spark, pairs, expected
):
    assert (
        create_local_df(spark, pairs, "x double, y double")
        .agg(pearson(col("x"), col("y")))
        .first()[0]
        == expected
    )
