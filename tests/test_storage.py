"""Check that table commits are atomic and scratch data is written to the configured checkpoint directory."""

import shutil
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from dayweave.failures import DATA_ERRORS
from dayweave.sources.files import SharedPath
from dayweave.sources.formats import JSON_ARRAYS, JSON_LINES, PARQUET
from dayweave.sources.frames import create_local_df
from dayweave.sources.scratch import materialize, scratch_for_step
from dayweave.sources.table import RETAINED_VERSIONS_SETTING, Table
from tests.support import assert_rows_equal, at, settings

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def days(spark, *rows):
    return create_local_df(spark, rows, "day date, n int")


def test_failed_write_leaves_rows_and_progress_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(days(spark, (MONDAY, 1)), step=1)
    with pytest.raises(DATA_ERRORS):
        table.replace(
            spark.range(9).select(
                when(col("id") < 8, 0).otherwise(raise_error("stop"))
            ),
            step=2,
        )
    assert_rows_equal(table.read(), [(MONDAY, 1)])
    assert table.progress == {"step": 1}


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(days(spark, (MONDAY, 1)))
    snapshot_df = table.read()
    for _ in range(5):
        table.replace(table.read().withColumn("n", col("n") * 2))
    assert_rows_equal(table.read(), [(MONDAY, 32)])
    assert_rows_equal(snapshot_df, [(MONDAY, 1)])


def test_replaces_only_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), "day").replace(
        days(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3))
    )
    table.append(days(spark, (MONDAY, 4), (TUESDAY, 5)))
    files_before = set(table.read([TUESDAY]).inputFiles())

    table.replace_partitions(days(spark, (None, 6)), [MONDAY, None])

    assert_rows_equal(table.read(), [(TUESDAY, 2), (TUESDAY, 5), (None, 6)])
    assert_rows_equal(table.read([MONDAY]), [])
    assert set(table.read([TUESDAY]).inputFiles()) == files_before


@pytest.mark.parametrize(
    "file_format",
    [PARQUET, JSON_LINES, JSON_ARRAYS],
    ids=["parquet", "lines", "arrays"],
)
def test_formats_round_trip_values_and_preserve_empty_table_schema(
    spark, tmp_path, file_format
):
    texts = [None, "", "null", " 7 ", 'a "b"\n\\', "😀 "]
    rows = [
        (text, {"inner": text}, at("2024-01-01 00:00:00.000001")) for text in texts
    ] + [(None, None, None)]
    df = create_local_df(
        spark, rows, "text string, nested struct<inner: string>, moment timestamp_ntz"
    )
    table = Table(spark, str(tmp_path / "with space"), file_format=file_format)
    assert_rows_equal(table.replace(df).read(), df.collect())
    assert table.replace(df.limit(0)).read().dtypes == df.dtypes
    assert table.read().isEmpty()


@pytest.mark.parametrize("partition_by", ["day", None])
def test_many_small_appends_are_compacted(spark, tmp_path, monkeypatch, partition_by):
    monkeypatch.setattr("dayweave.sources.table.MAX_APPENDS", 3)
    table = Table(spark, str(tmp_path), partition_by)
    for n in range(4):
        table.append(days(spark, (None, n)), appends=n + 1)

    assert_rows_equal(table.read(), [(None, n) for n in range(4)])
    assert (len(table.read().inputFiles()), table.progress) == (2, {"appends": 4})
    assert len(table.superseded_folders()) == 3
    assert not any(
        folder in path
        for folder in table.superseded_folders()
        for path in table.read().inputFiles()
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_conflicting_commit_of_same_version_is_rejected(spark, tmp_path):
    path = SharedPath(spark, str(tmp_path / "1.json"))
    path.publish_text("first ♥")
    with pytest.raises(FileExistsError):
        path.publish_text("second")
    assert path.read_text() == "first ♥"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_step_cleans_up_only_its_own_scratch_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_for_step(spark):
        step_files = materialize(spark.range(3)).inputFiles()
    assert not any(SharedPath(spark, path).exists() for path in step_files)
    assert outer_df.count() == 3


def test_appended_changes_are_merged_on_read_and_during_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dayweave.sources.table.MAX_APPENDS", 3)
    table = Table(
        spark,
        str(tmp_path),
        "day",
        fold="SELECT day, CAST(sum(n) AS INT) AS n FROM {rows} GROUP BY day",
    )
    for n in range(1, 5):
        table.append(days(spark, (MONDAY, n)))
    assert_rows_equal(Table(spark, str(tmp_path), "day").read(), [(MONDAY, 10)])
    assert_rows_equal(spark.read.parquet(*table.read().inputFiles()), [(6,), (4,)])


def test_retention_deletes_only_superseded_writes_from_current_application(
    spark, tmp_path
):
    Table(spark, str(tmp_path / "original")).replace(days(spark, (MONDAY, 0)))
    copied_dir = shutil.copytree(tmp_path / "original", tmp_path / "inherited")
    table = Table(spark, str(copied_dir))
    with settings(spark, {RETAINED_VERSIONS_SETTING: "2"}):
        for n in range(1, 5):
            table.replace(days(spark, (MONDAY, n)))
    assert sorted(path.name[:8] for path in copied_dir.glob("write=*")) == [
        "write=v1",
        "write=v4",
        "write=v5",
    ]
    assert_rows_equal(table.read(), [(MONDAY, 4)])
