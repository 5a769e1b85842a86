"""Scratch space that outlives any executor, in the folder named by ``spark.checkpoint.dir``.

Each application makes a folder of its own there, and that folder goes when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dayweave.sources.files import SharedPath

# Maps each shared scratch directory used so far to this application's subdirectory.
_process_scratch_dirs: dict[str, str] = {}
_step_scratch_dir: ContextVar[str | None] = ContextVar("step_folder", default=None)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch space."""
    return f"{_step_scratch_dir.get() or _get_process_scratch_dir(spark)}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to Parquet and reading it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics
    and column pruning for downstream reads.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_for_step(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so long-running streams do not accumulate files."""
    with SharedPath(spark, _get_process_scratch_dir(spark)).temporary_folder(
        "step"
    ) as step_dir:
        token = _step_scratch_dir.set(str(step_dir))
        try:
            yield
        finally:
            _step_scratch_dir.reset(token)


def _get_process_scratch_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_scratch_dir(spark)
    if shared_dir not in _process_scratch_dirs:
        _process_scratch_dirs[shared_dir] = str(
            SharedPath(spark, shared_dir).folder_until_exit("dayweave")
        )
    return _process_scratch_dirs[shared_dir]


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dayweave-"))
    return sc.getCheckpointDir()
