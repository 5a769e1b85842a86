"""Access to a job's read-only input directory and its output directory of stored tables."""

from __future__ import annotations

from threading import Lock, RLock

from pyspark.sql import DataFrame, SparkSession

from dayweave.sources.event_log import EventLog
from dayweave.sources.files import SharedPath
from dayweave.sources.formats import PARQUET, FileFormat
from dayweave.sources.frames import create_empty_df
from dayweave.sources.inputs import read_input, stream_input
from dayweave.sources.schemas import INPUT_TABLES
from dayweave.sources.scratch import new_scratch_path
from dayweave.sources.table import Table

_PROVISIONAL_COMMENT = "Published by a run without an output folder"

# Spark does not replace views atomically, so concurrent jobs in one application must serialize catalog access.
CATALOG_LOCK = RLock()


class Warehouse:
    """Input tables in ``data_dir`` and stored tables in ``out_dir``.

    Each input is a read-only file or directory at ``<data_dir>/<name>.parquet``. The table
    ``layer.name`` is stored at ``<out_dir>/<layer>/<name>``. Without ``out_dir``, tables are written to a
    new scratch directory, so the job starts from the inputs alone and its tables are deleted on application exit.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._root = str(SharedPath(spark, out_dir)) if out_dir else None
        self._is_lasting = bool(out_dir)
        self._claiming_root = Lock()

    @property
    def root(self) -> str:
        """The root directory of the stored tables. Scratch space is allocated lazily, so reports need none."""
        with self._claiming_root:
            self._root = self._root or new_scratch_path(self.spark)
        return self._root

    def input_path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.data_dir}/{name}.parquet")

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, name, str(self.input_path(name)))

    def input_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return stream_input(
            self.spark, name, str(self.input_path(name)), files_per_batch
        )

    def path(self, name: str) -> str:
        """Return the directory of the stored table ``layer.name``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        order_by: str | None = None,
        fold: str | None = None,
    ) -> Table:
        return Table(
            self.spark, self.path(name), partition_by, file_format, order_by, fold
        )

    def has(self, name: str) -> bool:
        return self._root is not None and self.table(name).exists()

    def store(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        return self.table(name, partition_by).replace(df).read()

    def raw_location(self, feed: str) -> str:
        """Return the location of a feed's stored raw table, falling back to the input before the first load."""
        if self.has(f"raw.{feed}"):
            return self.table(f"raw.{feed}").location
        return str(self.input_path(f"raw_{feed}"))

    def raw(self, feed: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[f"raw_{feed}"]).parquet(
            self.raw_location(feed)
        )

    def raw_or_empty(self, feed: str) -> DataFrame:
        """Return the raw table that a load builds on, or an empty DataFrame if none exists yet."""
        if self.has(f"raw.{feed}") or self.input_path(f"raw_{feed}").exists():
            return self.raw(feed)
        return create_empty_df(self.spark, INPUT_TABLES[f"raw_{feed}"])

    @property
    def event_log(self) -> EventLog:
        """The heart-rate event log, for jobs that append to it or stream from it."""
        return EventLog(
            self.spark,
            str(self.input_path("heart_events")),
            self.path("raw.heart_events"),
        )

    def heart_log(self) -> DataFrame:
        """Read the full event log: the input table plus the events consumed into this warehouse."""
        return self.event_log.read() if self._root else self.input("heart_events")

    def heart_log_tail(self, count: int) -> DataFrame:
        """Read a subset of :meth:`heart_log` that contains at least its last ``count`` events."""
        return (
            self.event_log.with_last(count)
            if self._root
            else self.input("heart_events")
        )

    def create_view(self, name: str, query: str) -> str:
        """Register the view ``layer.name`` in the catalog, with one namespace per layer, and return its name.

        A run without ``out_dir`` never replaces a persistent warehouse's view. On a conflict, it creates the
        temporary view ``layer_name`` instead.
        """
        layer = name.partition(".")[0]
        catalog = self.spark.catalog
        with CATALOG_LOCK:
            has_name_conflict = not self._is_lasting and catalog.tableExists(name)
            if (
                has_name_conflict
                and catalog.getTable(name).description != _PROVISIONAL_COMMENT
            ):
                name = name.replace(".", "_")
                self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
                return name
            comment = "" if self._is_lasting else f"COMMENT '{_PROVISIONAL_COMMENT}'"
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION :folder",
                {"folder": self.path(layer)},
            )
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} {comment} AS {query}")
        return name
