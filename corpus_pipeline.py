"""Pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``, and processes the full output of the previous stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from dayweave.llm.decontamination import drop_contaminated
from dayweave.llm.jaccard import drop_near_duplicates
from dayweave.llm.mixing import explode_mix
from dayweave.llm.queries import (
    build_production_mix,
    fit_production_quality_model,
    assign_production_shards,
    read_table,
)
from dayweave.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with the quality classifier. Keeps all rows if no labels are usable; null text is scored as empty."""
    return fit_production_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each row unchanged 0, 1 or 2 times. Null counts as its own source."""
    packed_df = docs.select(
        "doc_id", "text", "source", struct(*docs.drop("text").columns).alias("others")
    )
    return (
        explode_mix(build_production_mix(packed_df))
        .select("text", "others.*")
        .select(docs.columns)
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row. Both copies of a repeated document go to the same shard."""
    return assign_production_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
