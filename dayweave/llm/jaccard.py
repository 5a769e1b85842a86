"""An exact Jaccard self-join on word shingles, reduced to connected components.

Uses the pigeonhole segment filter of :mod:`dayweave.llm.segments` and never enumerates all pairs in a group:

1. Deduplicate identical sets, and use :mod:`dayweave.llm.screening` to prune those with no possible match.
   This removes most of a corpus.
2. Sort the remaining sets to co-locate likely matches, and join them within blocks of bounded size.
3. Prune sets that share too few tokens with other components.
4. Repack the rest into new blocks. Each set selects its lowest-cost segments and probes the other blocks
   that contain them.

Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    nullif,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from dayweave.llm.arrays import (
    RaggedArray,
    from_arrow_lists,
    sizes_to_offsets,
    hash_rows,
    iter_text_blocks,
    to_arrow_lists,
)
from dayweave.llm.rows import (
    DOCUMENT_KEY,
    join_on_document_key,
    keyed,
    add_running_total,
    split_by_candidate_keys,
)
from dayweave.llm.screening import find_isolated_sets
from dayweave.llm.segments import SizeBands, SimilarityJoinBlock
from dayweave.llm.words import WHITESPACE_TRANSLATION, build_shingle_sets, split_words
from dayweave.operators.components import connected_components
from dayweave.operators.rows import first_per_key, unique_column_name, join_null_safe
from dayweave.operators.sieve import BloomFilter
from dayweave.sources.scratch import materialize

BLOCK_TOKENS = 1 << 16

# A component is keyed by its set with the smallest document id, so the minimum key also gives that id.
_COMPONENT_KEY_TYPE = pa.struct({"first_id": pa.int64(), "digest": pa.int64()})
_COMPONENT_KEY_DDL = "struct<first_id: long, digest: long>"
_NULL_ID_SENTINEL = 2**63 - 1
# Smaller sets count as this many tokens, which bounds the number of sets in a block.
_MIN_SET_TOKENS = 32
# If a group of likely matches fills more blocks than this, repartition before the cross-block join.
_SKEW_THRESHOLD_BLOCKS = 16
_MAX_REPARTITION_ROUNDS = 3


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles, or
    a single shingle of all its words if it has too few. Two documents are connected if the Jaccard
    similarity of their sets is at least ``threshold``. Null, empty and blank texts have an empty set and
    match nothing.

    Every row is a separate document, even if its id is null or duplicated; ``component_id`` is null only if
    all ids in the component are null. Other columns are ignored, and empty input produces no rows.
    ``block_tokens`` sets how many tokens a task indexes at a time and does not affect the result.
    """
    assignments = _assign_components(
        docs, shingle_words, SizeBands(threshold), block_tokens
    )
    first_id = nullif("component.first_id", lit(_NULL_ID_SENTINEL))
    return assignments.select(
        *DOCUMENT_KEY, "n_shingles", coalesce(first_id, "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, in each component from :func:`find_jaccard_components`.

    Rows with the same id and text are deduplicated, even if they have no words.
    """
    assignments = _assign_components(
        docs, shingle_words, SizeBands(threshold), BLOCK_TOKENS
    )
    candidates, singletons = split_by_candidate_keys(
        docs, assignments.filter("has_company")
    )
    component_col = unique_column_name(docs, "component")
    grouped = join_on_document_key(
        candidates,
        assignments.select(
            *DOCUMENT_KEY, col("component.digest").alias(component_col)
        ).distinct(),
    )
    return singletons.union(
        first_per_key(
            grouped, [component_col], [asc_nulls_last("doc_id"), col("text")]
        ).drop(component_col)
    )


def _assign_components(
    docs: DataFrame, words: int, bands: SizeBands, block_tokens: int
) -> DataFrame:
    """Assign a ``component`` to each row. If ``has_company`` is false, the row is guaranteed to be a singleton."""
    summaries = keyed(docs, _summarize_shingles(words).alias("set")).select(
        *DOCUMENT_KEY, "set.*"
    )
    digest = when(col("n_shingles") > 0, col("digest")).otherwise(
        xxhash64(*DOCUMENT_KEY)
    )
    doc_digests = materialize(summaries.withColumn("digest", digest))
    first_id = coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("first_id")
    doc_struct = struct(first_id, *DOCUMENT_KEY, "n_shingles")
    distinct_sets = doc_digests.groupBy("digest").agg(
        F.min(doc_struct).alias("first"), count("*").alias("copies")
    )
    distinct_sets = distinct_sets.select(
        "digest",
        "copies",
        "first.*",
        struct("first.first_id", "digest").alias("component"),
    )

    total_tokens = doc_digests.agg(zeroifnull(F.sum("n_shingles"))).first()[0]
    deduplicated_texts = _drop_duplicate_sets(
        docs, doc_digests, materialize(distinct_sets.filter(col("copies") > 1))
    )
    isolated_sets = find_isolated_sets(
        deduplicated_texts,
        partial(_iter_shingle_sets, words=words),
        bands,
        total_tokens,
    )
    candidate_sets = distinct_sets.filter(col("n_shingles") > 0).join(
        isolated_sets, "digest", "anti"
    )
    candidate_keys = materialize(
        candidate_sets.select(*DOCUMENT_KEY, "first_id", "digest", "component")
    )
    candidate_docs = keyed(
        split_by_candidate_keys(docs, candidate_keys)[0], first_id, "text"
    )
    join_keys = ["first_id", "content_hash"]
    texts = candidate_docs.dropDuplicates(join_keys).join(candidate_keys, join_keys)
    sets = texts.select("digest", "component", _hash_shingles(words).alias("tokens"))
    labels = _find_connected_components(sets, bands, block_tokens).withColumnRenamed(
        "component", "linked"
    )

    set_components = distinct_sets.join(labels, "digest", "left").select(
        "digest",
        coalesce("linked", "component").alias("component"),
        (isnotnull("linked") | (col("copies") > 1)).alias("has_company"),
    )
    return doc_digests.join(materialize(set_components), "digest")


def _iter_shingle_sets(column: pa.Array, words: int) -> Iterator[RaggedArray]:
    return (
        build_shingle_sets(split_words(texts, WHITESPACE_TRANSLATION).hashed(), words)
        for texts in iter_text_blocks(column)
    )


def _drop_duplicate_sets(
    docs: DataFrame, doc_digests: DataFrame, duplicate_sets: DataFrame
) -> DataFrame:
    """Return ``text``, keeping only the first document of each duplicated set. Only duplicates are shuffled."""
    duplicate_keys = materialize(
        doc_digests.select(*DOCUMENT_KEY, "digest").join(
            duplicate_sets, "digest", "semi"
        )
    )
    keys_to_drop = join_null_safe(
        duplicate_keys, duplicate_sets.select(*DOCUMENT_KEY), DOCUMENT_KEY, "anti"
    ).select(*DOCUMENT_KEY)
    candidates, unique_docs = split_by_candidate_keys(docs, duplicate_keys)
    deduplicated = join_null_safe(
        keyed(candidates, "text"), keys_to_drop, DOCUMENT_KEY, "anti"
    )
    return unique_docs.select("text").union(deduplicated.select("text"))


def _summarize_shingles(words: int) -> Column:
    def summarize(column: pa.Array) -> pa.Array:
        blocks = (
            [sets.sizes, hash_rows(sets)] for sets in _iter_shingle_sets(column, words)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(fields, ["n_shingles", "digest"])
                for fields in blocks
            ]
        )

    return arrow_udf(summarize, "n_shingles long, digest long")("text")


def _hash_shingles(words: int) -> Column:
    def compute_hashes(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_arrow_lists(hashes.view(np.int64), offsets)
                for hashes, offsets in _iter_shingle_sets(column, words)
            ]
        )

    return arrow_udf(compute_hashes, "array<long>")("text")


def _find_connected_components(
    sets: DataFrame, bands: SizeBands, block_tokens: int
) -> DataFrame:
    """Return the final ``component`` of each ``digest``. Each input set starts in its own component."""
    merged = _merge_within_blocks(sets, 0, bands, block_tokens)
    sets = merged.withColumn("component", col("merged")).drop("merged")
    labels = sets.select("digest", "component")
    sets = _find_candidate_sets(sets, bands, block_tokens)
    for iteration in range(1, _MAX_REPARTITION_ROUNDS + 1):
        bucket_sizes = sets.groupBy("family").agg(
            F.sum(F.size("tokens")).alias("tokens")
        )
        if bucket_sizes.filter(
            col("tokens") > _SKEW_THRESHOLD_BLOCKS * block_tokens
        ).isEmpty():
            break
        merged = _merge_within_blocks(sets, iteration, bands, block_tokens)
        roots = connected_components(merged.select("component", "merged"))
        labels = materialize(_relabel_components(labels, roots))
        sets = _find_candidate_sets(
            materialize(_relabel_components(merged.drop("merged"), roots)),
            bands,
            block_tokens,
        )
    return _relabel_components(
        labels,
        connected_components(
            _find_cross_block_edges(sets, _find_candidate_blocks(sets, bands), bands)
        ),
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots, col("component") == col("node"), "left")
    return joined.withColumn("component", coalesce("root", "component")).drop(
        "node", "root"
    )


def _merge_within_blocks(
    sets: DataFrame, seed: int, bands: SizeBands, block_tokens: int
) -> DataFrame:
    """Partition the sets into blocks, join within each block, and add the resulting component as ``merged``.

    Sets with the same minimum token under the seeded permutation share a MinHash bucket (``family``) and
    are co-located. Each seed orders a bucket differently, so the blocks of one round are connected by those
    of the next.
    """

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cumulative_weights = sizes_to_offsets(
                np.maximum(from_arrow_lists(batch["tokens"]).sizes, _MIN_SET_TOKENS)
            )
            block_starts = np.flatnonzero(
                np.diff(cumulative_weights[:-1] // block_tokens, prepend=-1)
            )
            for start, stop in pairwise([*block_starts, len(batch)]):
                rows = batch.slice(start, stop - start)
                component_keys = _names(rows)
                block = SimilarityJoinBlock(
                    _extract_token_sets(rows), component_keys, bands
                )
                yield rows.append_column(
                    "merged",
                    pa.array(
                        list(map(block.root, component_keys)), _COMPONENT_KEY_TYPE
                    ),
                )

    minhash = array_min(
        transform("tokens", lambda token: token.bitwiseXOR(xxhash64(lit(seed))))
    )
    sort_keys = ["family", xxhash64("digest", lit(seed)), "digest"]
    partitioned = sets.select(
        "digest", "component", "tokens", minhash.alias("family")
    ).repartitionByRange(*sort_keys)
    schema = f"digest long, component {_COMPONENT_KEY_DDL}, tokens array<long>, family long, merged {_COMPONENT_KEY_DDL}"
    return materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(join_blocks, schema)
    )


def _extract_token_sets(batch: pa.RecordBatch) -> RaggedArray:
    values, offsets = from_arrow_lists(batch["tokens"])
    return RaggedArray(values.view(np.uint64), offsets)


def _names(batch: pa.RecordBatch) -> list[tuple]:
    return list(
        zip(*(field.to_numpy().tolist() for field in batch["component"].flatten()))
    )


def _find_candidate_sets(
    sets: DataFrame, bands: SizeBands, block_tokens: int
) -> DataFrame:
    """Return the sets that may match another component, with the maximum match size as ``largest_partner``.

    Such a match can only use tokens that occur in multiple components, and larger sets need more of them.
    Each set is assigned a new ``block``. Packing by size, MinHash bucket and component keeps sets that share
    a segment, as well as a large component and the similar sets outside it, within a few blocks.
    """
    tokens = sets.select(
        "digest",
        col("component.digest").alias("owner"),
        explode("tokens").alias("token"),
    )
    token_flags = tokens.groupBy("token").agg(
        (F.min("owner") != F.max("owner")).alias("contested")
    )
    shared_tokens = materialize(token_flags.filter("contested").select("token"))
    shared_counts = (
        tokens.join(shared_tokens, "token", "semi")
        .groupBy("digest")
        .agg(count("*").alias("usable"))
    )

    set_metadata = sets.select(
        "digest", "family", "component", F.size("tokens").cast("long").alias("size")
    )
    num_shared, size = col("usable"), col("size")
    eligible = set_metadata.join(shared_counts, "digest").filter(
        num_shared * bands.whole >= size * bands.part
    )
    weight = greatest(size, lit(_MIN_SET_TOKENS))
    magnitude = floor(log2(size))
    weighted = materialize(
        eligible.withColumns({"weight": weight, "magnitude": magnitude})
    )
    block_assignments = add_running_total(
        weighted, "weight", ["magnitude", "family", "component", "digest"]
    ).select(
        "digest",
        (floor(num_shared * (bands.whole + bands.part) / bands.part) - size).alias(
            "largest_partner"
        ),
        floor((col("total") - col("weight")) / block_tokens).alias("block"),
    )
    candidates, _ = BloomFilter.of(weighted, col("digest")).split(sets, col("digest"))
    return materialize(candidates.join(block_assignments, "digest"))


def _build_signature_index(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Build one row per segment ``signature`` and ``block``, summarizing its indexed sets and listing its probe sets."""

    def compute_signatures(column: pa.Array) -> pa.Array:
        values, offsets = from_arrow_lists(column)
        placements = bands.placements(np.diff(offsets))
        signatures = bands.cut(
            RaggedArray(values.view(np.uint64), offsets).take(placements.rows),
            placements.values,
        ).signatures
        in_own_band = np.repeat(
            np.diff(placements.rows, prepend=-1) > 0, signatures.sizes
        )
        entries = pa.StructArray.from_arrays(
            [signatures.values.view(np.int64), in_own_band], ["signature", "probing"]
        )
        return to_arrow_lists(entries, signatures.offsets[placements.offsets])

    size = F.size("tokens").cast("long")
    component_digest = col("component.digest")
    # The larger set of a pair is the probe side, so only index sets that can match one at least as large.
    is_indexed = col("largest_partner") >= size
    max_match_size = least("largest_partner", size)
    num_probes = (
        floor(
            (size + max_match_size)
            * (bands.whole - bands.part)
            / (bands.whole + bands.part)
        )
        + 1
    )
    segmented = sets.select(
        "block",
        when(is_indexed, component_digest).alias("holder"),
        when(is_indexed, size).alias("held_size"),
        struct(
            "digest",
            component_digest.alias("owner"),
            max_match_size.alias("limit"),
            num_probes.alias("units"),
        ).alias("prober"),
        arrow_udf(
            compute_signatures, "array<struct<signature: long, probing: boolean>>"
        )("tokens").alias("segments"),
    )
    return (
        segmented.select("*", inline("segments"))
        .groupBy("signature", "block")
        .agg(
            F.min("holder").alias("low"),
            F.max("holder").alias("high"),
            F.min("held_size").alias("smallest"),
            collect_list(when(col("probing"), col("prober"))).alias("probers"),
        )
    )


def _find_candidate_blocks(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """For each ``digest``, return the other blocks (``host``) that may contain a match from another component."""
    signature_index = materialize(_build_signature_index(sets, bands))
    postings = signature_index.dropna(subset="smallest").select(
        "signature", col("block").alias("host"), "low", "high", "smallest"
    )
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("hosts"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("smallest").alias("smallest"),
    )

    def may_match_other_component(*component_cols: str) -> Column:
        return (least("low", *component_cols) != greatest("high", *component_cols)) & (
            col("smallest") <= col("limit")
        )

    probe_candidates = signature_index.select("signature", "block", "probers").join(
        signature_stats, "signature", "left"
    )
    cost = when(may_match_other_component("owner"), col("hosts")).otherwise(0)
    probe_costs = probe_candidates.select("*", inline("probers")).withColumn(
        "cost", cost
    )
    ranked = probe_costs.withColumn(
        "rank",
        row_number().over(Window.partitionBy("digest").orderBy("cost", "signature")),
    )
    probes = ranked.filter((col("rank") <= col("units")) & (col("cost") > 0))
    grouped_probes = probes.groupBy("signature", "block").agg(
        collect_list("digest").alias("digests"),
        F.min("owner").alias("first_owner"),
        F.max("owner").alias("last_owner"),
        F.max("limit").alias("limit"),
    )
    is_candidate_block = (col("host") != col("block")) & may_match_other_component(
        "first_owner", "last_owner"
    )
    block_pairs = (
        grouped_probes.join(postings, "signature")
        .filter(is_candidate_block)
        .groupBy("block", "host")
    )
    probe_digests = block_pairs.agg(
        array_distinct(flatten(collect_list("digests"))).alias("digests")
    )
    return probe_digests.select("host", explode("digests").alias("digest"))


def _find_cross_block_edges(
    sets: DataFrame, candidate_blocks: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return edges between components. Each task indexes one block at a time and streams the probe rows against it."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            tokens = map(_extract_token_sets(batch).row, range(len(batch)))
            yield from zip(
                batch["host"].to_pylist(),
                batch["visiting"].to_pylist(),
                _names(batch),
                tokens,
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter(0)):
            join_sides = (side for _, side in groupby(rows, itemgetter(1)))
            _, _, component_keys, tokens = zip(*next(join_sides))
            block = SimilarityJoinBlock(
                RaggedArray(
                    np.concatenate(tokens), sizes_to_offsets(list(map(len, tokens)))
                ),
                component_keys,
                bands,
            )
            for probe_key, probe_rows in groupby(next(join_sides, []), itemgetter(2)):
                matched_key = block.link(probe_key, map(itemgetter(3), probe_rows))
                if matched_key != probe_key:
                    yield _build_edge_batch([probe_key], [matched_key])
            yield _build_edge_batch(
                component_keys, list(map(block.root, component_keys))
            )

    build_side = sets.select(
        col("block").alias("host"), lit(False).alias("visiting"), "component", "tokens"
    )
    probe_side = candidate_blocks.join(sets, "digest").select(
        "host", lit(True).alias("visiting"), "component", "tokens"
    )
    partitioned = (
        build_side.union(probe_side)
        .repartition("host")
        .sortWithinPartitions("host", "visiting", "component")
    )
    return partitioned.mapInArrow(
        find_edges, f"one {_COMPONENT_KEY_DDL}, other {_COMPONENT_KEY_DDL}"
    )


def _build_edge_batch(src_keys: list[tuple], dst_keys: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "one": pa.array(src_keys, _COMPONENT_KEY_TYPE),
            "other": pa.array(dst_keys, _COMPONENT_KEY_TYPE),
        }
    )
