"""File formats for stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import struct, to_json

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class FileFormat:
    writer: Callable[[DataFrame], DataFrameWriter]
    reader: Callable[[SparkSession], DataFrameReader]


def _json_array_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that emits one JSON array file per Arrow batch, keeping files small without a shuffle."""

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"value": ["[" + ",\n".join(batch.column(0).to_pylist()) + "]"]}
            )

    records = rows.select(to_json(struct("*"), _JSON_OPTIONS).alias("record"))
    return (
        records.mapInArrow(to_json_arrays, "value string")
        .write.format("text")
        .option("maxRecordsPerFile", 1)
    )


PARQUET = FileFormat(
    writer=lambda rows: rows.write.format("parquet"),
    reader=lambda spark: spark.read.format("parquet"),
)

# One record per line, so Spark can split the files.
JSON_LINES = FileFormat(
    writer=lambda rows: rows.write.format("json").options(**_JSON_OPTIONS),
    reader=lambda spark: spark.read.format("json"),
)

# Each file is one top-level array of records, for tools that expect a JSON document.
JSON_ARRAYS = FileFormat(
    writer=_json_array_writer,
    reader=lambda spark: spark.read.format("json").option("multiLine", True),
)
