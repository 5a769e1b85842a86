from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dayweave.operators.skew import HOT_KEY_ROWS_SETTING
from dayweave.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import Inputs, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "dayweave-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A large UTC offset with daylight saving exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> Inputs:
    """Return empty input tables for the test to populate."""
    return Inputs(spark, tmp_path)


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return EdgeCaseTableGenerator(seed=1).build()


@pytest.fixture
def odd_inputs(inputs: Inputs, odd_rows: dict[str, list[dict]]) -> Inputs:
    """Populate the input tables with edge cases: ties, nulls, duplicates and boundary values."""
    for table, rows in odd_rows.items():
        inputs.add(table, *rows)
    return inputs


@pytest.fixture
def small_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Treat keys with more than five rows as hot, so that small tables exercise skew handling."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def one_person(inputs: Inputs) -> Inputs:
    """Populate five days of data for one subject, with a nap, a tie, a gap, a duplicate commit and invalid values."""
    sleep_sessions = [
        ("s1", "2024-01-06", "28800", "90"),
        ("s2", "2024-01-06", "1800", "60"),
        ("s3", "2024-01-07", "21600", "80"),
        ("s4", "2024-01-07", "21600", "70"),
        ("s5", "2024-01-08", "25200", "104"),
        ("s6", "2024-01-10", "n/a", "76"),
    ]
    inputs.add(
        "raw_sleep",
        *(
            dict(zip(["id", "day", "total_sleep_duration", "efficiency"], row))
            for row in sleep_sessions
        ),
    )
    inputs.add(
        "raw_weather",
        {
            "dt": "1704542400",
            "main": {"temp": "283.15", "humidity": "70"},
            "weather": [{"main": "Rain"}, {}],
        },
        {
            "dt": "1704715200",
            "main": {"temp": "273.15", "humidity": "40"},
            "weather": [],
        },
    )
    commits = [
        ("c1", "2024-01-06T10:00:00Z"),
        ("c2", "2024-01-06T10:00:00Z"),
        ("c2", "2024-01-07T23:59:59Z"),
        ("c3", "2024-01-09T09:00:00Z"),
        ("c4", "2024-02-01T00:00:00Z"),
        ("c5", "bad"),
    ]
    inputs.add(
        "raw_commits",
        *({"sha": sha, "pushed_at": pushed_at} for sha, pushed_at in commits),
    )
    return inputs


@pytest.fixture(params=["sample tables", "odd rows"])
def any_data(request: pytest.FixtureRequest, data_root: Path) -> Path:
    """A data folder: once the sample tables and once the odd rows."""
    return (
        request.getfixturevalue("odd_inputs").data_dir
        if request.param == "odd rows"
        else data_root / "sf0.01"
    )
