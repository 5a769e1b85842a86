"""Queries that run the operators with production settings on the Parquet tables in one directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    isnull,
    length,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    sort_array,
)

from dayweave.llm.chat import format_chats
from dayweave.llm.decontamination import compute_benchmark_overlap
from dayweave.llm.jaccard import find_jaccard_components
from dayweave.llm.mixing import mix_sources
from dayweave.llm.quality import QualityModel, fit_quality_model
from dayweave.llm.repeats import remove_duplicate_substrings
from dayweave.llm.rows import add_running_total
from dayweave.llm.sharding import assign_shards
from dayweave.llm.token_counts import count_tokens
from dayweave.llm.url_filter import ManualRule, classify_urls, mine_rules

SOURCE_WEIGHTS = [3, 1, 2]
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
URL_RULES = [
    ManualRule("allow", "org", "/"),
    ManualRule("block", "example.org", "/es/"),
    ManualRule("block", "example.org", "/en/1"),
    ManualRule("allow", "com", "/fr/"),
    ManualRule("block", "com", "/de/"),
]
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, and cap the session's Arrow batches at 4 MB unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_production_mix(docs: DataFrame) -> DataFrame:
    """Mix sources to 150% of the corpus size. Weights cycle through 3, 1, 2 in code point order, nulls last."""
    sources = docs.select(
        "source", isnull("source").alias("unnamed"), lit(1).alias("one")
    ).distinct()
    weight_index = ((col("total") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    ranked_sources = add_running_total(sources, "one", ["unnamed", "source"])
    weights = ranked_sources.select(
        "source", lit(SOURCE_WEIGHTS)[weight_index].alias("weight")
    )
    return mix_sources(docs, weights, BUDGET_SHARE, MAX_EPOCHS)


def assign_production_shards(docs: DataFrame) -> DataFrame:
    """Assign documents to 40 shards balanced by stored size, keeping identical texts together."""
    return assign_shards(docs, NUM_SHARDS, _text_byte_length() + RECORD_OVERHEAD_BYTES)


def fit_production_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on ``quality`` labels outside the holdout fold. The only metadata is the log2 bucket of the reported length."""
    training_labels = labels.filter(~_is_holdout()).select(
        "doc_id", col("quality").alias("label")
    )
    return fit_quality_model(
        docs, training_labels, [floor(log2(coalesce("n_chars", length("text"))))]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mix = build_production_mix(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page. Pages matching a manual rule provide the labels to mine rules for the rest."""
    pages = read_table(spark, data_dir, "pages")
    labelled_pages = classify_urls(pages, URL_RULES).dropna(subset="rule")
    mined_rules = mine_rules(
        labelled_pages.select("url", (col("verdict") == "block").alias("blocked"))
    )
    return classify_urls(pages, URL_RULES, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum that readers can use to verify its text.

    ``law`` is always ``bytes``: shards are balanced by size, so assignments are not stable when the shard
    count changes and ``grown_shard`` is null. Null text is treated as empty and has checksum 0.
    """
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", coalesce(crc32("text"), lit(0))
    )
    return assign_production_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_jaccard_components(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    overlap = compute_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), TOKENIZER_FILE
    )
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return token_counts.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag the 25% held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_production_quality_model(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def repeat_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing every 200-byte substring that occurs more than once."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
