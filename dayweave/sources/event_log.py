"""The heart-rate event log, written by all consumers and read by all reports and streams.

The input table provides the history. The first consumer records that table's maximum id as a cutoff, after which
only the log assigns ids. Each append is an atomically published directory, so file streams can tail the log::

    <folder>/_history_end
    <folder>/append-3/part-....parquet
    <folder>/append-3/_state.json

A log stores a single topic and does not support concurrent writers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from dayweave.functions.ranges import any_of
from dayweave.functions.times import utc_now
from dayweave.operators.ordered import with_global_row_number, with_preceding_max
from dayweave.operators.rows import union_all
from dayweave.sources.files import SharedPath, find_last_sequence_number
from dayweave.sources.frames import create_empty_df
from dayweave.sources.inputs import read_input, stream_files, stream_input
from dayweave.sources.schemas import EVENT_FIELDS, INPUT_TABLES, MESSAGE_KEY
from dayweave.sources.scratch import materialize

_EVENT_COLUMNS = ["id", *EVENT_FIELDS, "ingested_at"]
_ENTRY_SCHEMA = (
    INPUT_TABLES["heart_events"] + ", topic_partition bigint, msg_offset bigint"
)
# Synthetic partition for events added to the input table after the cutoff. Their original id is the offset.
_INPUT_PARTITION = -1


@dataclass(frozen=True)
class EventLog:
    """An append-only log made up of the input table at ``history_path`` and the appends in ``folder``."""

    spark: SparkSession
    history_path: str
    folder: str

    def exists(self) -> bool:
        return self._has_history() or self._history_end() is not None

    def read(self) -> DataFrame:
        if self._history_end() is None:
            return self._history()
        history_dfs = (
            [self._until_closed(self._history())] if self._has_history() else []
        )
        return union_all([*history_dfs, self._appended().select(_EVENT_COLUMNS)])

    def read_from(self, first_id: int) -> DataFrame:
        """Read events with ``id >= first_id``. Directories that end before that id are skipped without listing."""
        cutoff_id = self._history_end()
        if cutoff_id is None or first_id <= cutoff_id:
            events = self.read()
        else:
            events = self._appended(lambda state: state["last_id"] >= first_id).select(
                _EVENT_COLUMNS
            )
        return events.filter(col("id") >= first_id)

    def with_last(self, count: int) -> DataFrame:
        """Read at least the last ``count`` events. Log-assigned ids are contiguous, so the start id can be derived."""
        first_id = self._state(self._appends()).get("last_id", 0) - count + 1
        return (
            self.read_from(first_id)
            if first_id > (self._history_end() or 0)
            else self.read()
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the log, including appends from consumers that start later."""
        if not self.exists():
            raise FileNotFoundError(f"There is no event log at {self.history_path}")
        appended_df = stream_files(
            self.spark, _ENTRY_SCHEMA, f"{self.folder}/append-*", files_per_batch
        )
        return self._until_closed(self._history_stream(files_per_batch)).union(
            appended_df.select(_EVENT_COLUMNS)
        )

    def consumed(self) -> DataFrame:
        """Return the events consumed from the topic, with their partition and offset."""
        return self._appended().filter(col("topic_partition") != _INPUT_PARTITION)

    def latecomers(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream events added to the input table after the cutoff, in the schema that :meth:`append` expects."""
        late_events = self._history_stream(files_per_batch).filter(
            col("id") > self._close_history()
        )
        key_cols = [
            lit(_INPUT_PARTITION).cast("bigint").alias("topic_partition"),
            col("id").alias("msg_offset"),
        ]
        return late_events.select(
            col("ingested_at").alias("broker_ts"), *key_cols, *EVENT_FIELDS
        )

    def append(self, messages: DataFrame) -> None:
        """Assign ids to new decoded messages and append them. Idempotent across replays and consumer groups.

        Ids follow broker arrival order and always increase with the offset within a partition.
        """
        entries = materialize(messages.select("broker_ts", *MESSAGE_KEY, *EVENT_FIELDS))
        stats = (
            entries.groupBy("topic_partition")
            .agg(F.min("msg_offset"), F.max("msg_offset"), F.count("*"))
            .collect()
        )
        append_count = self._appends()
        state = self._state(append_count)
        last_id = state.get("last_id", self._close_history())
        last_offsets = dict(state.get("last_offsets", []))
        row_count = sum(row[-1] for row in stats)
        overlapping_ranges = {}
        for partition, min_offset, max_offset, _ in stats:
            if partition in last_offsets and min_offset <= last_offsets[partition]:
                overlapping_ranges[partition] = min_offset, max_offset
            last_offsets[partition] = max(
                max_offset, last_offsets.get(partition, max_offset)
            )
        if overlapping_ranges:
            entries = materialize(
                entries.join(
                    self._logged_within(overlapping_ranges), MESSAGE_KEY, "anti"
                )
            )
            row_count = entries.count()
        if not row_count:
            return
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        _assign_ids(entries, last_id).write.parquet(f"{self.folder}/{temp_dir}")
        state = {
            "last_id": last_id + row_count,
            "last_offsets": list(last_offsets.items()),
        }
        self._file(f"{temp_dir}/_state.json").publish_text(json.dumps(state))
        self._file(f"append-{append_count + 1}").publish(self._file(temp_dir))

    def _logged_within(self, ranges: dict[int, tuple[int, int]]) -> DataFrame:
        """Return the logged messages within each given partition's inclusive offset range."""

        def reaches_any_range(state: dict) -> bool:
            return any(
                last >= ranges[partition][0]
                for partition, last in state["last_offsets"]
                if partition in ranges
            )

        partition, offset = map(col, MESSAGE_KEY)
        in_range = any_of(
            [
                (partition == part_id) & offset.between(*bounds)
                for part_id, bounds in ranges.items()
            ]
        )
        return self._appended(reaches_any_range).filter(in_range)

    def _close_history(self) -> int:
        """Return the cutoff up to which input events keep their ids, recording it if no consumer has yet."""
        if self._history_end() is None:
            max_id = (
                self._history().agg(F.max("id")).first()[0]
                if self._has_history()
                else None
            )
            self._file("_history_end").publish_text(str(max_id or 0))
        return self._history_end()

    def _history_end(self) -> int | None:
        marker = self._file("_history_end")
        return int(marker.read_text()) if marker.exists() else None

    def _until_closed(self, history_df: DataFrame) -> DataFrame:
        cutoff_id = self._history_end()
        return (
            history_df
            if cutoff_id is None
            else history_df.filter(col("id") <= cutoff_id)
        )

    def _has_history(self) -> bool:
        return SharedPath(self.spark, self.history_path).exists()

    def _history(self) -> DataFrame:
        return read_input(self.spark, "heart_events", self.history_path)

    def _history_stream(self, files_per_batch: int | None) -> DataFrame:
        return stream_input(
            self.spark,
            "heart_events",
            self.history_path,
            files_per_batch,
            may_be_missing=True,
        )

    def _appended(self, predicate: Callable[[dict], bool] | None = None) -> DataFrame:
        """Read all appends, or binary search their monotonic states and start at the first to match ``predicate``."""
        append_ids = range(1, self._appends() + 1)
        start_index = (
            bisect_left(append_ids, True, key=lambda n: predicate(self._state(n)))
            if predicate
            else 0
        )
        paths = [
            f"{self.folder}/append-{append_id}"
            for append_id in append_ids[start_index:]
        ]
        if not paths:
            return create_empty_df(self.spark, _ENTRY_SCHEMA)
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def _appends(self) -> int:
        return find_last_sequence_number(
            lambda append_id: self._file(f"append-{append_id}")
        )

    def _state(self, append_id: int) -> dict:
        """Return the log's ``last_id`` and ``last_offsets`` as of the given append."""
        return (
            json.loads(self._file(f"append-{append_id}/_state.json").read_text())
            if append_id
            else {}
        )

    def _file(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/{name}")


def _assign_ids(entries: DataFrame, last_id: int) -> DataFrame:
    # Use a running max: a message cannot arrive before one with a lower offset, regardless of its timestamp.
    df = with_preceding_max(
        entries, ["topic_partition"], "msg_offset", "broker_ts", "arrival"
    )
    numbered_df = with_global_row_number(
        df.withColumn("arrival", greatest("arrival", "broker_ts")),
        ["arrival", *MESSAGE_KEY],
        "id",
    )
    events = numbered_df.withColumns(
        {"id": col("id") + last_id, "ingested_at": utc_now()}
    )
    return events.select(*_EVENT_COLUMNS, *MESSAGE_KEY)
