"""Single-pass prefilter that finds sets that cannot be similar to any other set in the corpus.

Each segment subset unique to a set implies at least one difference from every other set, so a set with more
unique segments than its distance tolerance has no match. Finding these requires counting all segment
signatures, about one per two words. One row per signature would shuffle four times their size, so they are
packed into sorted arrays, one per chunk of sets and signature range. Each entry holds a 48-bit signature
and a 16-bit owner id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayweave.llm.arrays import (
    RaggedArray,
    from_arrow_lists,
    mix64,
    sizes_to_offsets,
    hash_rows,
    to_arrow_lists,
)
from dayweave.llm.segments import SizeBands

_OWNER_ID_BITS = np.uint64(16)
# Replaces the owner id when a signature occurs more than once in a chunk.
_SHARED_OWNER_SENTINEL = np.uint64(0xFFFF)
_SIGNATURES_PER_CHUNK = 1 << 20
_TOKENS_PER_RANGE = 1 << 20
_SETS_PER_BATCH = 1 << 13

_OWNER_LIST_DDL = "roster array<struct<digest: long, tolerance: long>>"


class _SignatureOwners(NamedTuple):
    """One owner per (set, band) pair, with the ``counts`` and ``signatures`` of their non-empty segments."""

    digests: np.ndarray
    tolerances: np.ndarray
    counts: np.ndarray
    signatures: np.ndarray


def find_isolated_sets(
    texts: DataFrame,
    build_sets: Callable[[pa.Array], Iterator[RaggedArray]],
    bands: SizeBands,
    total_tokens: int,
) -> DataFrame:
    """Return the ``digest`` of each ``text`` set guaranteed to have no match. Duplicate sets are never returned.

    ``total_tokens`` determines the number of ranges, so task memory does not grow with the corpus. A common
    signature is shuffled only once per chunk. Hash collisions can only cause a set to remain a candidate.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(total_tokens // _TOKENS_PER_RANGE, 4 * num_partitions)

    def emit_signature_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        owner_batches = (
            owners
            for batch in batches
            for sets in build_sets(batch["text"])
            for owners in _holders(sets, bands)
        )
        return (
            _partition_signatures(chunk, num_ranges)
            for chunk in _iter_signature_chunks(owner_batches)
        )

    signature_blocks = texts.select("text").mapInArrow(
        emit_signature_blocks,
        f"range long, chunk long, entries array<long>, {_OWNER_LIST_DDL}",
    )
    unique_signature_owners = signature_blocks.groupBy("range").applyInArrow(
        _find_unique_signature_owners,
        f"chunk long, holders array<short>, {_OWNER_LIST_DDL}",
    )
    return unique_signature_owners.groupBy("chunk").applyInArrow(
        _select_isolated_sets, "digest long"
    )


def _holders(sets: RaggedArray, bands: SizeBands) -> Iterator[_SignatureOwners]:
    nonempty_sets = np.flatnonzero(sets.sizes)
    for start in range(0, len(nonempty_sets), _SETS_PER_BATCH):
        batch = sets.take(nonempty_sets[start : start + _SETS_PER_BATCH])
        band_assignments = bands.placements(batch.sizes)
        signatures, segment_ids = bands.cut(
            batch.take(band_assignments.rows), band_assignments.values
        )
        nonempty_segments = np.flatnonzero(np.bincount(segment_ids))
        tolerances = bands.tolerance(
            batch.sizes[band_assignments.rows], band_assignments.values
        )
        counts = np.diff(nonempty_segments.searchsorted(signatures.offsets))
        yield _SignatureOwners(
            hash_rows(batch)[band_assignments.rows],
            tolerances,
            counts,
            signatures.values[nonempty_segments],
        )


def _iter_signature_chunks(
    batches: Iterator[_SignatureOwners],
) -> Iterator[_SignatureOwners]:
    """Combine batches into chunks of about a million signatures, keeping owner ids within 16 bits."""
    pending, num_owners, num_signatures = [], 0, 0
    for batch in batches:
        pending.append(batch)
        num_owners = num_owners + len(batch.digests)
        num_signatures = num_signatures + len(batch.signatures)
        if (
            num_signatures >= _SIGNATURES_PER_CHUNK
            or num_owners + 2 * _SETS_PER_BATCH >= _SHARED_OWNER_SENTINEL
        ):
            yield _SignatureOwners(*map(np.concatenate, zip(*pending)))
            pending, num_owners, num_signatures = [], 0, 0
    if pending:
        yield _SignatureOwners(*map(np.concatenate, zip(*pending)))


def _partition_signatures(chunk: _SignatureOwners, num_ranges: int) -> pa.RecordBatch:
    """Range-partition the chunk's distinct signatures. One output row also holds the chunk's owner list."""
    owner_ids = np.arange(len(chunk.digests), dtype=np.uint64)
    entries = np.sort(
        chunk.signatures << _OWNER_ID_BITS | np.repeat(owner_ids, chunk.counts)
    )
    is_duplicate = np.diff(entries >> _OWNER_ID_BITS) == 0
    entries[:-1][is_duplicate] |= _SHARED_OWNER_SENTINEL
    entries = entries[np.append(True, ~is_duplicate)]
    range_ids, sizes = np.unique(
        (entries >> _OWNER_ID_BITS).view(np.int64) // (2**48 // num_ranges + 1),
        return_counts=True,
    )

    # Derive the id from the content, so a retried task with different chunk boundaries cannot reuse it.
    chunk_id = int(
        mix64(chunk.digests.view(np.uint64) + owner_ids).sum().view(np.int64)
    )
    owners = pa.StructArray.from_arrays(
        [chunk.digests, chunk.tolerances], ["digest", "tolerance"]
    )
    return pa.record_batch(
        {
            "range": range_ids,
            "chunk": np.full(len(range_ids), chunk_id),
            "entries": to_arrow_lists(entries.view(np.int64), sizes_to_offsets(sizes)),
            "roster": to_arrow_lists(
                owners,
                (np.arange(len(range_ids) + 1) > chunk_id % len(range_ids))
                * len(owners),
            ),
        }
    )


def _find_unique_signature_owners(parcels: pa.Table) -> pa.Table:
    """For each row in one signature range, return the owner ids of its globally unique signatures."""
    entries, offsets = from_arrow_lists(parcels["entries"].combine_chunks())
    _, signature_ids, counts = np.unique(
        entries >> int(_OWNER_ID_BITS), return_inverse=True, return_counts=True
    )
    owner_ids = entries.astype(np.uint16)
    unique_indices = np.flatnonzero(
        (counts[signature_ids] == 1) & (owner_ids != _SHARED_OWNER_SENTINEL)
    )
    owner_id_lists = to_arrow_lists(
        owner_ids[unique_indices].view(np.int16), unique_indices.searchsorted(offsets)
    )
    return pa.table(
        {
            "chunk": parcels["chunk"],
            "holders": owner_id_lists,
            "roster": parcels["roster"],
        }
    )


def _select_isolated_sets(replies: pa.Table) -> pa.Table:
    """Return the digests of a chunk's sets whose unique segment count exceeds the tolerance in all their bands."""
    digests, tolerances = (
        field.to_numpy()
        for field in replies["roster"].combine_chunks().flatten().flatten()
    )
    owner_ids = from_arrow_lists(replies["holders"].combine_chunks()).values.view(
        np.uint16
    )
    is_candidate = (
        np.bincount(owner_ids, minlength=len(digests))[: len(digests)] <= tolerances
    )
    return pa.table({"digest": np.setdiff1d(digests, digests[is_candidate])})
