"""Exact substring deduplication across a corpus, using sparse suffix arrays.

Only suffixes that start at anchors are sorted (see :mod:`dayweave.llm.pieces`), bucketed by prefix.
Suffixes in singleton buckets are never shuffled, and identical chunks are sorted once. A bucket too large
for one task, such as that of a widely quoted passage, is split again with longer anchors, up to the full
window length. Hashes are used only for partitioning: every match is confirmed by comparing bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from dayweave.llm.arrays import from_arrow_lists, sizes_to_offsets, to_arrow_lists
from dayweave.llm.pieces import (
    split_into_chunks,
    joined_runs,
    pack_runs,
    find_repeated_spans,
    unpack_run_boundaries,
    unique_runs,
)
from dayweave.llm.rows import DOCUMENT_KEY, join_on_document_key, keyed
from dayweave.operators.rows import unique_column_name, join_null_safe, union_all
from dayweave.operators.sieve import BloomFilter
from dayweave.sources.scratch import materialize

CHUNKS_PER_BUCKET = 2_048

# A segment is a byte range of a document beginning at ``start``. It represents ``copies`` identical segments.
_SEGMENT_KEY = [*DOCUMENT_KEY, "start"]
_SEGMENT_DDL = "doc_id long, content_hash long, start long, copies long"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, bucket_pieces: int = CHUNKS_PER_BUCKET
) -> DataFrame:
    """Remove from ``text`` every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    ``text`` is replaced by ``kept``, the remaining bytes, and ``removed``, the maximal removed byte ranges
    (zero-based, end-exclusive). A range may split a multibyte character. All occurrences are removed,
    including overlapping ones and those within a single document. Matches never span documents.

    Null texts are treated as empty, and texts shorter than ``length`` are left intact. Duplicate rows match
    each other regardless of id. Other columns are preserved, and empty input gives empty output.
    ``bucket_pieces`` sets how many suffixes a task sorts together and does not affect the result.
    """
    if length < 1:
        raise ValueError("The length must be at least one byte")
    content = col("text").cast("binary")
    keyed_docs = keyed(
        docs,
        lit(0).cast("long").alias("start"),
        lit(1).cast("long").alias("copies"),
        "text",
    )
    segments = keyed_docs.withColumn("content", content).drop("text")
    unique_run_dfs = []
    for anchor in sorted(
        {max(length // 5, 1), length - math.isqrt(length) + 1, length}
    ):
        anchor_profile = materialize(
            _profile_anchors(segments, length, anchor, bucket_pieces)
        )
        bucket_results = materialize(
            _suffix_sort_buckets(segments, anchor_profile, length, anchor)
        )
        unique_run_dfs += [
            df.where(size("runs") > 0).select(*DOCUMENT_KEY, "runs")
            for df in (anchor_profile, bucket_results)
        ]
        segments = bucket_results.dropna(subset="content").drop("runs")
        if segments.isEmpty():
            break

    runs_col = unique_column_name(docs, "unique_runs")
    packed_col = unique_column_name(docs, "packed")
    runs_by_document = (
        union_all(unique_run_dfs)
        .groupBy(*DOCUMENT_KEY)
        .agg(flatten(collect_list("runs")).alias(runs_col))
    )
    removal_result = _remove_repeated_spans(packed_col, runs_col, length)
    joined = join_on_document_key(
        docs.withColumn(packed_col, _compress(content)), runs_by_document
    ).withColumn(packed_col, removal_result)
    return joined.withColumns(
        {name: col(packed_col)[name] for name in ("kept", "removed")}
    ).drop("text", packed_col, runs_col)


def _profile_anchors(
    segments: DataFrame, length: int, anchor: int, bucket_pieces: int
) -> DataFrame:
    """Return each segment's ``runs`` with a unique anchor. Each oversized bucket appears in some row's ``crowded``."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in split_into_chunks(batch["content"], length, anchor):
                rows = batch.drop_columns("content").take(chunks.row)
                runs = pack_runs(
                    rows["start"].to_numpy() + chunks.start, chunks.windows
                )
                yield rows.append_column("run", pa.array(runs)).append_column(
                    "bucket", pa.array(chunks.bucket)
                )

    buckets = (
        segments.mapInArrow(extract_anchors, f"{_SEGMENT_DDL}, run long, bucket long")
        .groupBy("bucket")
        .agg(
            (F.sum("copies") == 1).alias("is_lone"),
            ((F.count("*") > bucket_pieces) & lit(anchor < length)).alias("is_crowded"),
            *(F.max(name).alias(name) for name in [*_SEGMENT_KEY, "run"]),
        )
    )
    anchor_profile = (
        buckets.where("is_lone OR is_crowded")
        .groupBy(*_SEGMENT_KEY)
        .agg(
            sort_array(collect_list(when(col("is_lone"), col("run")))).alias("runs"),
            collect_list(when(col("is_crowded"), col("bucket"))).alias("crowded"),
        )
    )
    return anchor_profile.withColumn(
        "runs", arrow_udf(joined_runs, "array<long>")("runs")
    )


def _suffix_sort_buckets(
    segments: DataFrame, anchor_profile: DataFrame, length: int, anchor: int
) -> DataFrame:
    """Return rows with either a chunk's unique ``runs`` or, if it must be split again, its ``content``."""
    compressed = segments.withColumn("content", _compress(col("content")))
    segments_with_runs = join_null_safe(
        compressed, anchor_profile.drop("crowded"), _SEGMENT_KEY, "left"
    )
    chunk_schema = f"{_SEGMENT_DDL}, content binary, lead long, bucket long"
    chunks = segments_with_runs.mapInArrow(
        partial(_iter_candidate_chunks, length=length, anchor=anchor), chunk_schema
    )
    oversized_filter = BloomFilter.of(
        anchor_profile.select(explode("crowded").alias("bucket")), col("bucket")
    )
    partition_key = when(col("deferred"), xxhash64("content")).otherwise(col("bucket"))
    keyed_chunks = oversized_filter.mark(chunks, col("bucket"), "deferred").withColumn(
        "bucket", partition_key
    )
    sorted_chunks = keyed_chunks.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_chunks.mapInArrow(
        partial(_iter_bucket_results, length=length),
        f"{_SEGMENT_DDL}, content binary, runs array<long>",
    )


def _iter_candidate_chunks(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks not already known to be unique, merging duplicates within each batch."""
    for batch in batches:
        segment_starts = batch["start"].to_numpy()
        copies = batch["copies"].to_numpy()
        singleton_runs = from_arrow_lists(batch["runs"])
        singleton_boundaries = unpack_run_boundaries(singleton_runs).ravel()
        candidates: dict[bytes, list[int]] = {}
        for chunks in split_into_chunks(
            pa.array(_decompress(batch["content"]), pa.large_binary()), length, anchor
        ):
            doc_offsets = segment_starts[chunks.row] + chunks.start
            buffer_ends = chunks.place + chunks.windows + length - 1
            chunk_fields = [
                chunks.place,
                buffer_ends,
                copies[chunks.row],
                chunks.row,
                doc_offsets,
                chunks.lead,
                chunks.bucket,
            ]
            is_candidate = (
                singleton_boundaries.searchsorted(
                    chunks.row << 32 | doc_offsets, "right"
                )
                % 2
                == 0
            )
            for buffer_start, buffer_end, count, *metadata in np.column_stack(
                chunk_fields
            )[is_candidate].tolist():
                candidates.setdefault(
                    chunks.data[buffer_start:buffer_end], [0, *metadata]
                )[0] += count
        if candidates:
            count, row, start, lead, bucket = np.array(list(candidates.values())).T
            keys = {name: batch[name].take(row) for name in DOCUMENT_KEY}
            columns = {
                "start": start,
                "copies": count,
                "content": list(candidates),
                "lead": lead,
                "bucket": bucket,
            }
            yield pa.record_batch(keys | columns)


def _iter_bucket_results(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    def build_result_batch(
        chunks: pa.RecordBatch, content: pa.Array, runs: pa.Array
    ) -> pa.RecordBatch:
        return (
            chunks.select([*_SEGMENT_KEY, "copies"])
            .append_column("content", content)
            .append_column("runs", runs)
        )

    for batch in rebatch_by_bucket(batches):
        deferred = batch.filter(batch["deferred"])
        yield build_result_batch(
            deferred, deferred["content"], pa.nulls(len(deferred), pa.list_(pa.int64()))
        )

        # Duplicated chunks have no unique windows, but single-copy chunks must still be compared against them.
        active = batch.filter(pc.invert(batch["deferred"]))
        active = active.filter(
            pc.is_in(
                active["bucket"], active["bucket"].filter(pc.equal(active["copies"], 1))
            )
        )
        bucket_offsets = sizes_to_offsets(
            np.unique(active["bucket"].to_numpy(), return_counts=True)[1]
        )
        runs = unique_runs(
            active["content"].to_pylist(),
            active["lead"].to_numpy(),
            bucket_offsets,
            length,
        )
        absolute_runs = to_arrow_lists(
            runs.values + pack_runs(active["start"].to_numpy(), 0)[runs.rows],
            runs.offsets,
        )
        yield build_result_batch(
            active, pa.nulls(len(active), pa.binary()), absolute_runs
        ).filter(pc.equal(active["copies"], 1))


def rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks that are sorted by bucket so that no bucket spans two batches.

    Duplicate chunks are merged incrementally, so a passage repeated across the corpus is buffered only once.
    """
    pending = []
    for batch in batches:
        merged = _merge_duplicate_chunks(pa.concat_batches([*pending, batch]))
        buckets = merged["bucket"].to_numpy()
        last_bucket_start = buckets.searchsorted(buckets[-1])
        if last_bucket_start:
            yield merged.slice(0, last_bucket_start)
        pending = [merged.slice(last_bucket_start)]
    yield from pending


def _merge_duplicate_chunks(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate chunks by content, keeping the first occurrence and summing ``copies``."""
    indexed = pa.table(
        {
            "content": chunks["content"],
            "copies": chunks["copies"],
            "row": np.arange(len(chunks)),
        }
    )
    groups = indexed.group_by("content", use_threads=False).aggregate(
        [("row", "min"), ("copies", "sum")]
    )
    groups = groups.drop_columns("content").sort_by("row_min")
    deduplicated = chunks.take(groups["row_min"].combine_chunks())
    copies_index = chunks.schema.get_field_index("copies")
    return deduplicated.set_column(
        copies_index, chunks.field(copies_index), groups["copies_sum"].combine_chunks()
    )


def _compress(content: Column) -> Column:
    """Compress full texts with Zstandard before a shuffle, to two thirds of their size under Spark's default codec."""

    def compress(column: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [compressor.compress(value.as_py() or b"") for value in column], pa.binary()
        )

    return arrow_udf(compress, "binary")(content)


def _decompress(column: pa.Array) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))


def _remove_repeated_spans(
    compressed_col: str, unique_runs_col: str, length: int
) -> Column:
    def remove_spans(contents: pa.Array, runs: pa.Array) -> pa.Array:
        get_unique_runs = from_arrow_lists(runs).row
        results = []
        for row_index, content in enumerate(_decompress(contents)):
            spans = find_repeated_spans(
                len(content), get_unique_runs(row_index).tolist(), length
            )
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span),
                len(content),
            ]
            results.append(
                (
                    spans,
                    b"".join(
                        content[start:end]
                        for start, end in zip(boundaries[::2], boundaries[1::2])
                    ),
                )
            )
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    return arrow_udf(remove_spans, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        compressed_col, unique_runs_col
    )
