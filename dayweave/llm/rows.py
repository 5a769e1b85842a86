"""Helpers for keying documents and joining results back to them while shuffling as little text as possible.

Ids may be null or duplicated, so the document key combines ``doc_id`` with a content hash.
Operators work on these narrow keys and join back to the full rows only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from dayweave.operators.rows import unique_column_name, join_null_safe
from dayweave.operators.sieve import BloomFilter
from dayweave.sources.scratch import materialize

DOCUMENT_KEY = ["doc_id", "content_hash"]

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20


def content_hash(content: Sequence[str] = ("text",)) -> Column:
    # xxhash64 skips nulls, so also hash a null flag for each column.
    return xxhash64(*content, *(isnull(name) for name in content))


def keyed(
    docs: DataFrame, *columns: Column | str, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Select the document key, followed by the given columns."""
    return docs.select(
        col("doc_id").cast("long"),
        content_hash(content).alias("content_hash"),
        *columns,
    )


def join_on_document_key(
    docs: DataFrame, results: DataFrame, content: Sequence[str] = ("text",)
) -> DataFrame:
    """Left join ``results`` onto ``docs`` by document key. The key must be unique in ``results``."""
    hash_col = unique_column_name(docs, "own_hash")
    result_col = unique_column_name(docs, "found")
    same_id = col("doc_id").eqNullSafe(col(result_col)["doc_id"])
    joined = docs.withColumn(hash_col, content_hash(content)).join(
        results.select(struct("*").alias(result_col)),
        same_id & (col(hash_col) == col(result_col)["content_hash"]),
        "left",
    )
    added_columns = {
        name: col(result_col)[name]
        for name in results.columns
        if name not in DOCUMENT_KEY
    }
    return joined.withColumns(added_columns).drop(hash_col, result_col)


def split_by_candidate_keys(
    docs: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches for ``keys`` and definite non-matches, which can skip the join."""
    bloom_filter = BloomFilter.of(keys, xxhash64(*DOCUMENT_KEY))
    return bloom_filter.split(
        docs, xxhash64(col("doc_id").cast("long"), content_hash())
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join for small materialized input, or else a sort-merge join so AQE can handle skew.

    Size is measured as JSON because repetitive rows compress so well that file size underestimates it.
    """
    num_rows, num_bytes = rows.agg(
        count("*"), zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    return rows.hint(
        "broadcast"
        if num_rows <= MAX_BROADCAST_ROWS and num_bytes <= MAX_BROADCAST_BYTES
        else "merge"
    )


def add_running_total(
    rows: DataFrame, value_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``total``, the inclusive running sum of ``value_col``. ``order_by`` must have no ties.

    Rows are range-partitioned, and each partition's running sum is offset by the totals of earlier
    partitions. This supports arbitrarily skewed ``within`` groups. The input is read twice.
    """
    partitioned = materialize(
        rows.repartitionByRange(*within, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    partition_keys = [*within, "range"]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(F.sum(value_col).alias("sum"))
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    offsets = subtotals.select(
        *partition_keys, F.sum("sum").over(preceding_window).alias("carried")
    ).dropna(subset="carried")
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value_col).over(running_window) + coalesce("carried", lit(0))
    joined = join_null_safe(partitioned, broadcast(offsets), partition_keys, "left")
    return joined.withColumn("total", total).drop("range", "carried")
