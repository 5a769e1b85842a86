"""Versioned tables with atomic commits.

Spark's overwrite mode deletes before it writes, so a failed job loses the table. Here every write
goes to a new directory, and a small versioned manifest then lists the directories that make up the table::

    <table>/write=v3-5f1c09aa/day=2024-01-05/part-....parquet
    <table>/_versions/3.json

By default nothing is deleted, so a DataFrame keeps reading the snapshot it was created from. With
``spark.dayweave.keptVersions`` set, an application deletes its own writes once they have been unreferenced
for that many versions. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dayweave.sources.files import SharedPath, find_last_sequence_number
from dayweave.sources.formats import PARQUET, FileFormat
from dayweave.sources.frames import create_empty_df

PartitionValue = date | int | str | None

# Number of appended directories a partition can accumulate before it is compacted.
MAX_APPENDS = 100

RETAINED_VERSIONS_SETTING = "spark.dayweave.keptVersions"

# Per table, maps each directory written by this application to the last version that referenced it.
# Only these directories are ever deleted.
_process_writes: dict[str, dict[str, int]] = defaultdict(dict)


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    latest_write: str = ""
    folders: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)
    fold: str | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table, optionally partitioned by one column of dates, integers or path-safe strings.

    Keyword arguments to the write methods are committed as :attr:`progress` atomically with the
    data, so a restarted job can tell exactly what has already been written.

    A merge-on-read table defines ``fold``: a SQL query over ``{rows}`` that merges appended changes
    into the current rows. It is stored with the table and applied on read and during compaction.
    ``order_by`` is the sort column for rebalanced files, which enables data skipping within them.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    file_format: FileFormat = PARQUET
    order_by: str | None = None
    fold: str | None = None

    def exists(self) -> bool:
        return self._version_file(1).exists()

    @property
    def progress(self) -> dict[str, Any]:
        return self._current().progress

    @property
    def location(self) -> str:
        """The directory of the current data files, or a glob if they span several directories."""
        data_dirs = self._current().folders
        return (
            f"{self.path}/{data_dirs[0]}"
            if len(data_dirs) == 1
            else f"{self.path}/{{{','.join(data_dirs)}}}"
        )

    @property
    def latest_write(self) -> str:
        """The directory written by the latest commit."""
        return f"{self.path}/{self._current().latest_write}"

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        schema = StructType.fromJson(version.schema)
        data_dirs = (
            version.folders
            if partitions is None
            else self._folders_of(version, partitions)
        )
        if not data_dirs:
            return create_empty_df(self.spark, schema)
        reader = (
            self.file_format.reader(self.spark)
            .schema(schema)
            .option("basePath", self.path)
        )
        rows = reader.load([f"{self.path}/{data_dir}" for data_dir in data_dirs]).drop(
            "write"
        )
        if version.fold and max(_count_appends_per_partition(data_dirs).values()) > 1:
            rows = self.spark.sql(version.fold, rows=rows)
        return rows.select(schema.names) if self.partition_by else rows

    def replace(self, rows: DataFrame, **progress: Any) -> Table:
        """Overwrite the entire table with ``rows``."""
        return self._commit(self._current(), [], self.gathered(rows), progress)

    def append(self, rows: DataFrame, **progress: Any) -> Table:
        """Append ``rows``, creating the table if it does not exist.

        New rows are not shuffled, as they usually span few partitions. If they span many, call :meth:`gathered` first.
        """
        self._compact()
        version = self._current()
        return self._commit(version, version.folders, rows, progress)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[PartitionValue], **progress: Any
    ) -> Table:
        """Overwrite the given partitions with ``rows``, truncating any that receive no rows."""
        version = self._current()
        replaced_dirs = set(self._folders_of(version, partitions))
        retained_dirs = [
            data_dir for data_dir in version.folders if data_dir not in replaced_dirs
        ]
        return self._commit(version, retained_dirs, self.gathered(rows), progress)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files, splitting partitions too large for one task."""
        if not self.partition_by:
            return rows
        rows = rows.hint("rebalance", self.partition_by)
        return (
            rows.sortWithinPartitions(self.partition_by, self.order_by)
            if self.order_by
            else rows
        )

    def partitions_of(self, rows: DataFrame) -> list[PartitionValue]:
        """Collect the distinct partition values in ``rows``. The date range or bucket count bounds the result size."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def superseded_folders(self) -> list[str]:
        """List unreferenced write directories, which a retention policy can expire once no job reads them."""
        version = self._current()
        referenced_dirs = {data_dir.partition("/")[0] for data_dir in version.folders}
        matches = (
            re.fullmatch(r"write=v(\d+)-\w+", name)
            for name in SharedPath(self.spark, self.path).child_names()
        )
        completed_dirs = [
            match[0] for match in matches if match and int(match[1]) <= version.number
        ]
        return [
            f"{self.path}/{name}"
            for name in completed_dirs
            if name not in referenced_dirs
        ]

    def free_own_writes(self, retained_versions: int = 1) -> None:
        """Delete directories written by this application that no retained version references."""
        own_writes = _process_writes[self.path]
        version = self._current()
        referenced_dirs = {data_dir.partition("/")[0] for data_dir in version.folders}
        for name, last_used_version in list(own_writes.items()):
            if (
                name not in referenced_dirs
                and last_used_version <= version.number - retained_versions
            ):
                SharedPath(self.spark, f"{self.path}/{name}").remove()
                del own_writes[name]

    def _compact(self) -> None:
        """Rewrite each partition fragmented by many small appends into a single directory."""
        version = self._current()
        append_counts = _count_appends_per_partition(version.folders)
        fragmented = [
            name.rpartition("=")[2]
            for name, count in append_counts.items()
            if count >= MAX_APPENDS
        ]
        if fragmented and self.partition_by:
            self.replace_partitions(self.read(fragmented), fragmented)
        elif fragmented:
            self.replace(self.read().hint("rebalance"))

    def _commit(
        self,
        base: _Version,
        retained_dirs: list[str],
        rows: DataFrame,
        progress: dict[str, Any],
    ) -> Table:
        number = base.number + 1
        write_dir = f"write=v{number}-{uuid.uuid4().hex[:8]}"
        dirs = retained_dirs + self._write(rows, write_dir)
        merge_sql = self.fold or base.fold
        version = _Version(
            number,
            rows.schema.jsonValue(),
            write_dir,
            dirs,
            base.progress | progress,
            merge_sql,
        )
        self._version_file(number).publish_text(json.dumps(asdict(version)))
        writes = _process_writes[self.path]
        writes.update(
            dict.fromkeys(
                [
                    write_dir,
                    *(writes.keys() & {name.partition("/")[0] for name in dirs}),
                ],
                number,
            )
        )
        if retained_versions := self.spark.conf.get(RETAINED_VERSIONS_SETTING, None):
            # Retain at least two versions, as a job's result may still read the version it replaced.
            self.free_own_writes(max(int(retained_versions), 2))
        return self

    def _write(self, rows: DataFrame, write_dir: str) -> list[str]:
        target = f"{self.path}/{write_dir}"
        if self.partition_by is None:
            self.file_format.writer(rows).save(target)
            return [write_dir]
        self.file_format.writer(rows).partitionBy(self.partition_by).save(target)
        names = SharedPath(self.spark, target).child_names()
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _folders_of(
        self, version: _Version, partitions: Iterable[PartitionValue]
    ) -> list[str]:
        values = {
            "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
            for value in partitions
        }
        return [
            data_dir
            for data_dir in version.folders
            if data_dir.rpartition("=")[2] in values
        ]

    def _current(self) -> _Version:
        number = find_last_sequence_number(self._version_file)
        return (
            _Version(**json.loads(self._version_file(number).read_text()))
            if number
            else _Version()
        )

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/_versions/{number}.json")


def _count_appends_per_partition(data_dirs: list[str]) -> Counter[str]:
    return Counter(data_dir.partition("/")[2] for data_dir in data_dirs)
