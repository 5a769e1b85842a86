"""Import records that another tool has already fetched and saved as JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from dayweave.functions.times import to_utc_ntz
from dayweave.plans.raw_tables import replace_subjects
from dayweave.sources.files import SharedPath
from dayweave.sources.formats import JSON_ARRAYS
from dayweave.sources.frames import create_local_df
from dayweave.sources.schemas import RECORD_SCHEMAS
from dayweave.sources.scratch import materialize
from dayweave.sources.warehouse import Warehouse


def read_saved_records(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a feed's JSON array files, using file modification time as ``loaded_at``. Fails on malformed files."""
    reader = JSON_ARRAYS.reader(spark).schema(
        f"subject_id bigint, {RECORD_SCHEMAS[feed]}, `timestamp` string"
    )
    records_df = reader.option("mode", "FAILFAST").load(folder)
    timestamped_df = records_df.withColumn(
        "loaded_at", to_utc_ntz(col("_metadata.file_modification_time"))
    )
    if feed == "commits":
        timestamped_df = timestamped_df.withColumn(
            "pushed_at", coalesce("pushed_at", "timestamp")
        )
    return timestamped_df.drop("timestamp")


def import_json_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Replace subjects' raw rows with the records in their saved JSON files, and return counts per feed.

    Files are read from ``<folder>/<feed>/subject_id=<number>/``, where ``folder`` defaults to ``<data_dir>/saved``.
    Each contains an array of records. Commits fall back to ``timestamp`` when ``pushed_at`` is null. Subjects
    without files keep their rows; subjects whose files contain no records have their rows deleted.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)

    def import_feed(feed: str, path: str) -> tuple[str, int, int]:
        records_df = materialize(read_saved_records(spark, path, feed))
        subjects_df = materialize(
            spark.read.format("binaryFile").load(path).select("subject_id").distinct()
        )
        replace_subjects(
            warehouse,
            feed,
            subjects_df.select(col("subject_id").cast("bigint")),
            records_df,
        )
        return feed, subjects_df.count(), records_df.count()

    paths = {feed: f"{folder or data_dir + '/saved'}/{feed}" for feed in RECORD_SCHEMAS}
    feed_counts = [
        import_feed(feed, path)
        for feed, path in paths.items()
        if SharedPath(spark, path).exists()
    ]
    return create_local_df(
        spark, feed_counts, "feed string, subjects bigint, row_count bigint"
    )
