"""Helpers for small files and directory listings on any Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a file system accessible to the whole cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def child_names(self) -> list[str]:
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_path)

    def publish(self, temp_path: SharedPath) -> None:
        """Atomically rename a completed file or directory to this path. Raise ``FileExistsError`` if it exists."""
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            raise FileExistsError(f"Another writer has already published {self}")

    def folder_until_exit(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        self._fs.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        temp_dir = self._new_folder(prefix)
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def remove(self) -> None:
        """Recursively delete a directory created by this application."""
        self._fs.delete(self._path, True)

    def _new_folder(self, prefix: str) -> SharedPath:
        subdir = SharedPath(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subdir._path)
        return subdir


def find_last_sequence_number(get_path: Callable[[int], SharedPath]) -> int:
    """Return the last number in a contiguous 1-based path sequence, or 0. Galloping search avoids a listing."""
    number, step = 0, 1
    while step:
        if get_path(number + step).exists():
            number, step = number + step, step * 2
        else:
            step //= 2
    return number
