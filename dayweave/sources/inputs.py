"""Batch and streaming readers for input tables stored as a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayweave.sources.files import SharedPath
from dayweave.sources.schemas import INPUT_TABLES


def read_input(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def stream_input(
    spark: SparkSession,
    table: str,
    path: str,
    files_per_batch: int | None,
    may_be_missing: bool = False,
) -> DataFrame:
    source = SharedPath(spark, path)
    if source.is_file() or (may_be_missing and not source.exists()):
        # File streams require an existing directory or a glob, so use a glob that matches only this path.
        parent, _, name = str(source).rpartition("/")
        path = f"{parent}/{{{name}}}"
    return stream_files(spark, INPUT_TABLES[table], path, files_per_batch)


def stream_files(
    spark: SparkSession, schema: str, path: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
