"""Write to a feed's raw table and track its changes for incremental reads.

Each load first records the affected subjects in a journal under its load number, then commits the rows
together with that number. A reader that saves its checkpoint (see :func:`position`) can therefore pick up
all later changes, including deletes, regardless of row timestamps.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from dayweave.models.staging import publish_staging_view
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.table import Table
from dayweave.sources.warehouse import Warehouse


class RawTableCheckpoint(NamedTuple):
    """A raw table's load count and its input file paths, keyed by a hash of path, size and modification time."""

    loads: int
    files: dict[int, str]

    def saved(self) -> dict[str, Any]:
        return {"loads": self.loads, "files": sorted(self.files)}


class RawTableChanges(NamedTuple):
    """Rows from new input files and subjects affected by new loads, if any, and whether an input was rewritten."""

    rows: DataFrame | None
    subjects: DataFrame | None
    rewritten: bool


def replace_subjects(
    warehouse: Warehouse, feed: str, subjects: DataFrame, df: DataFrame, **progress: Any
) -> None:
    """Replace all rows for ``subjects`` with ``df`` and refresh the staging view."""
    unchanged_df = warehouse.raw_or_empty(feed).join(subjects, "subject_id", "anti")
    load_number = _record_load(warehouse, feed, subjects)
    warehouse.table(f"raw.{feed}").replace(
        unchanged_df.unionByName(df), loads=load_number, **progress
    )
    publish_staging_view(warehouse, feed)


def append_rows(warehouse: Warehouse, feed: str, df: DataFrame) -> None:
    """Append ``df`` to the raw table and refresh the staging view."""
    table = warehouse.table(f"raw.{feed}")
    load_number = _record_load(warehouse, feed, df.select("subject_id").distinct())
    table.append(
        df if table.exists() else warehouse.raw(feed).unionByName(df), loads=load_number
    )
    publish_staging_view(warehouse, feed)


def position(warehouse: Warehouse, feed: str) -> RawTableCheckpoint:
    input_path = warehouse.input_path(f"raw_{feed}")
    files = {}
    if input_path.exists():
        listing = warehouse.spark.read.format("binaryFile").load(str(input_path))
        files = dict(
            listing.select(
                xxhash64("path", "length", "modificationTime"), "path"
            ).collect()
        )
    return RawTableCheckpoint(_get_load_count(warehouse, feed), files)


def get_changes_between(
    warehouse: Warehouse, feed: str, saved: dict[str, Any], current: RawTableCheckpoint
) -> RawTableChanges:
    known_hashes = set(saved["files"])
    new_paths = [
        path
        for file_hash, path in current.files.items()
        if file_hash not in known_hashes
    ]
    new_loads = range(saved["loads"] + 1, current.loads + 1)
    return RawTableChanges(
        (
            warehouse.spark.read.schema(INPUT_TABLES[f"raw_{feed}"]).parquet(*new_paths)
            if new_paths
            else None
        ),
        (
            _get_journal_table(warehouse, feed).read(new_loads).select("subject_id")
            if new_loads
            else None
        ),
        not known_hashes <= current.files.keys(),
    )


def _record_load(warehouse: Warehouse, feed: str, subjects: DataFrame) -> int:
    load_number = _get_load_count(warehouse, feed) + 1
    _get_journal_table(warehouse, feed).append(
        subjects.select("subject_id", lit(load_number).alias("load"))
    )
    return load_number


def _get_load_count(warehouse: Warehouse, feed: str) -> int:
    return warehouse.table(f"raw.{feed}").progress.get("loads", 0)


def _get_journal_table(warehouse: Warehouse, feed: str) -> Table:
    return warehouse.table(f"audit.{feed}_subjects_by_load", "load")
