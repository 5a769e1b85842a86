"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import cache
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayweave import plain_sql
from dayweave.jobs import Job
from dayweave.sources.event_log import EventLog
from dayweave.sources.files import SharedPath
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.table import Table
from dayweave.sources.warehouse import Warehouse

at = datetime.fromisoformat

# Defaults for non-nullable columns; tests can override them per row.
_COLUMN_DEFAULTS = {
    "subject_id": 1,
    "topic_partition": 0,
    "loaded_at": at("2024-02-01 00:30"),
    "fetched_at": at("2024-03-07 00:10"),
    "ingested_at": at("2024-02-01 12:00"),
    "broker_ts": at("2024-03-06 12:00"),
}


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))


class Inputs:
    """A test data directory with one Parquet directory per input table, plus a sibling output directory."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.data_dir = folder / "data"
        self.out_dir = folder / "out"
        for table in INPUT_TABLES:
            self.folder(table).mkdir(parents=True)
            self.add(table)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.data_dir), str(self.out_dir))

    def folder(self, table: str) -> Path:
        return self.data_dir / f"{table}.parquet"

    def add(self, table: str, *rows: dict[str, Any]) -> None:
        """Append the rows as a new Parquet file. Omitted columns are null unless they have a default."""
        file_name = f"{len(list(self.folder(table).iterdir())):04}.parquet"
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        temp_path = self.folder(table) / f".{file_name}"
        pq.write_table(
            pa.Table.from_pylist(
                [_COLUMN_DEFAULTS | row for row in rows], arrow_schema(table)
            ),
            temp_path,
        )
        temp_path.rename(temp_path.with_name(file_name))

    def run(self, job: Job, **options: Any) -> DataFrame:
        return job(self.spark, str(self.data_dir), str(self.out_dir), **options)

    def stored(self, table: str) -> DataFrame:
        return self.warehouse.table(table).read()


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = data_dir / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def fetch_sql_rows(data_dir: Path, query_name: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(plain_sql.statement(query_name)).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: Path, query_name: str) -> None:
    assert_rows_match_sql(result.columns, result.collect(), data_dir, query_name)


def assert_rows_match_sql(
    columns: list[str], rows: Iterable[Sequence], data_dir: Path, query_name: str
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(plain_sql.statement(query_name))
        assert columns == expected.columns
        assert_rows_equal(rows, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats within the tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    # The arbitrary offset moves bucket boundaries off round numbers so floating-point noise does not change the key.
    return non_float_keys, [
        math.floor(value * 1e6 + 0.318) for value in row if isinstance(value, float)
    ]


def _values_match(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return type(a) is type(b) and a == b


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_before_commit(table: Table) -> Iterator[None]:
    """Inject and expect a failure after the job writes the table's new files but before it commits them."""
    with _fail_on_publish(f"{table.path}/_versions/", publish_first=False):
        yield


@contextmanager
def stopped_after_commit(table: Table) -> Iterator[None]:
    """Inject and expect a failure immediately after the job commits to the table."""
    with _fail_on_publish(f"{table.path}/_versions/", publish_first=True):
        yield


@contextmanager
def stopped_after_append(event_log: EventLog) -> Iterator[None]:
    """Inject and expect a failure immediately after the job appends to the event log."""
    with _fail_on_publish(f"{event_log.folder}/append-", publish_first=True):
        yield


@contextmanager
def _fail_on_publish(target: str, publish_first: bool) -> Iterator[None]:
    original_publish = SharedPath.publish

    def publish_with_failure(path: SharedPath, draft: SharedPath) -> None:
        is_target = target in str(path)
        if publish_first or not is_target:
            original_publish(path, draft)
        if is_target:
            raise RuntimeError("stopped by the test")

    with patch.object(SharedPath, "publish", publish_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
