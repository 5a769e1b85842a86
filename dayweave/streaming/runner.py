"""Run streaming queries so that batch boundaries, replays and restarts never change the result.

Events can arrive arbitrarily late and must still be counted, so no watermark could expire state. Jobs
therefore keep their state in tables instead of the executors' state stores. Each batch appends only
its own changes, which are merged on read and during compaction.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dayweave.sources.frames import create_empty_df
from dayweave.sources.scratch import scratch_for_step
from dayweave.sources.table import Table

NO_BATCH_ID = -1


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming query.

    Attributes:
        every_seconds: processing-time trigger interval. None processes all available data and then stops.
        batch_limit: maximum number of files or Kafka messages per batch. None means no limit.
    """

    every_seconds: int | None = None
    batch_limit: int | None = None


AVAILABLE_NOW = Pace()


def start(writer: DataStreamWriter, output_path: str, pace: Pace) -> StreamingQuery:
    """Start or resume a query. The checkpoint is stored under ``output_path`` so it stays with the output."""
    writer = writer.option("checkpointLocation", f"{output_path}/_checkpoint")
    if pace.every_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{pace.every_seconds} seconds").start()


def run(writer: DataStreamWriter, output_path: str, pace: Pace) -> None:
    """Run a query until it has caught up, is stopped or fails."""
    query = start(writer, output_path, pace)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_log(stream: DataFrame, output_path: str, pace: Pace) -> DataFrame:
    """Append a stream exactly once to a Parquet directory, creating it if needed, and return all its rows."""
    run(
        stream.writeStream.format("parquet").option("path", output_path),
        output_path,
        pace,
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(output_path)


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether a batch has yet to be applied. Spark can replay the last batch after a restart."""
    return not table.exists() or table.progress["batch"] < batch_id


def maintain_table(
    table: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    pace: Pace,
) -> DataFrame:
    """Incrementally update a table from a stream and return its rows.

    ``process_batch`` is called with each pending batch and its id. It must end with a single write to the
    table, recording that id as the ``batch`` progress value.
    """

    def process_if_pending(batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            with scratch_for_step(table.spark):
                process_batch(batch, batch_id)

    run(stream.writeStream.foreachBatch(process_if_pending), table.path, pace)
    if not table.exists():
        process_batch(create_empty_df(table.spark, stream.schema), NO_BATCH_ID)
    return table.read()
