"""Similarity digests built from statistically improbable features, based on Roussev (2010).

Every 32-byte window is ranked by how rare its entropy is in the corpus. Each neighbourhood votes for its
rarest window, and windows with enough votes become features. Features are inserted in order into a chain
of small Bloom filters, and two chains are compared by their bit overlap, corrected for chance. If no
window gets enough votes, as in any text under 70 bytes, the digest falls back to all 8-byte windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from dayweave.llm.arrays import (
    TextBuffer,
    expand_ranges,
    hash_spans,
    hash_windows,
    find_minimizer_runs,
    mix64,
    sizes_to_offsets,
    iter_text_blocks,
)

WINDOW_BYTES = 32
SHORT_WINDOW_BYTES = 8
NEIGHBOURHOOD = 32
MIN_VOTES = 8
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160

_FILTER_BITS = 8 * FILTER_BYTES
_BIT_SHIFTS = np.arange(5, dtype=np.uint64) * np.uint64(11)
# Bit overlap below this fraction is ignored, because unrelated filters can reach it by chance.
_NOISE_THRESHOLD = 0.1

# A byte that occurs c times lowers a window's entropy in proportion to c log c. The sum of these terms is
# the window's entropy class. Terms are fixed-point (1/16 units) so the rolling sum has no rounding errors.
ENTROPY_TERMS = [
    round(16 * count * math.log2(count)) if count else 0
    for count in range(WINDOW_BYTES + 1)
]
_NUM_ENTROPY_CLASSES = ENTROPY_TERMS[-1] + 1
_ENTROPY_TERM_DELTAS = bytes(np.diff(ENTROPY_TERMS).tolist()).ljust(256, b"\0")
_BLOCK_BYTES = 1 << 16


def rank_entropies(docs: DataFrame) -> list[int]:
    """Rank the entropy classes, rarest first, by counting every window of every ``text``.

    Store the result with the fingerprints: only those built with the same ranks are comparable. Windows
    below 10% of the maximum entropy are treated as padding and rank last. Ties are broken by higher
    entropy first, so if there are no windows the ranking depends on entropy alone.
    """

    def count_entropy_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_ENTROPY_CLASSES, np.int64)
        for batch in batches:
            for texts in iter_text_blocks(batch["text"], _BLOCK_BYTES):
                classes = compute_entropy_classes(texts.data)
                stops = np.maximum(texts.ends - WINDOW_BYTES + 1, texts.starts)
                counts += np.bincount(
                    classes[: texts.ends[-1] + 1], minlength=_NUM_ENTROPY_CLASSES
                )
                counts -= np.bincount(
                    classes[expand_ranges(stops, texts.ends + 1 - stops)],
                    minlength=_NUM_ENTROPY_CLASSES,
                )
        observed_classes = np.flatnonzero(counts)
        yield pa.record_batch(
            {"entropy": observed_classes, "windows": counts[observed_classes]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_entropy_classes, "entropy long, windows long"
    )
    totals = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    order = sorted(
        range(_NUM_ENTROPY_CLASSES),
        key=lambda entropy: (
            entropy > 0.9 * _NUM_ENTROPY_CLASSES,
            totals.get(entropy, 0),
        ),
    )
    return np.argsort(order).tolist()


def fingerprint(text: Column | str, ranks: Sequence[int]) -> Column:
    """Compute the binary digest of a text: 256 bytes per 160 features, or roughly per 4 kB of input.

    The digest depends only on the text and ``ranks``. Null and empty texts produce an empty digest. A text
    too short or too uniform for any window to get enough votes has about one feature per byte.
    """
    rank_table = np.array(ranks, np.uint64) << np.uint64(32)

    def compute_digests(column: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(column, _BLOCK_BYTES)
        return pa.concat_arrays(
            [
                _build_bloom_filter_chains(
                    *_extract_features(texts, rank_table), len(texts.starts)
                )
                for texts in blocks
            ]
        )

    return arrow_udf(compute_digests, "binary")(text)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Estimate the fraction of features that two fingerprints share, as a symmetric score from 0 to 1.

    Identical fingerprints score 1. Null is treated as empty, which scores 0 against any non-empty fingerprint.
    """

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.fill_null(b"").to_pylist(), right.fill_null(b"").to_pylist())
        return pa.array(
            [
                (
                    1.0
                    if a == b
                    else _compute_filter_overlap(
                        _unpack_bloom_filters(a), _unpack_bloom_filters(b)
                    )
                )
                for a, b in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(left_col, right_col)


def compute_entropy_classes(data: bytes) -> np.ndarray:
    """Compute the entropy class of the window starting at each byte, using a rolling sum."""
    values = np.frombuffer(data + bytes(WINDOW_BYTES), np.uint8)
    equal_before, equal_after = np.zeros((2, len(values)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        matches = (values[lag:] == values[:-lag]).view(np.uint8)
        equal_before[lag:] += matches
        equal_after[:-lag] += matches
    deltas = np.frombuffer(
        equal_before.tobytes().translate(_ENTROPY_TERM_DELTAS), np.uint8
    ).astype(np.int16)
    deltas[WINDOW_BYTES:] -= np.frombuffer(
        equal_after.tobytes().translate(_ENTROPY_TERM_DELTAS), np.uint8
    )[:-WINDOW_BYTES]
    return np.cumsum(deltas, dtype=np.int16)[WINDOW_BYTES - 1 : -1]


def _extract_features(
    texts: TextBuffer, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct features, in order of first occurrence."""
    window_ranks = ranks.take(compute_entropy_classes(texts.data))
    votes = find_minimizer_runs(
        window_ranks,
        texts.starts,
        texts.ends,
        WINDOW_BYTES + NEIGHBOURHOOD - 1,
        NEIGHBOURHOOD,
    )
    is_feature = votes.count >= MIN_VOTES
    rows = votes.row[is_feature]
    hashes = hash_windows(texts.data, votes.choice[is_feature], WINDOW_BYTES)
    featureless_rows = np.flatnonzero(
        (np.bincount(rows, minlength=len(texts.starts)) == 0)
        & (texts.ends > texts.starts)
    )
    if len(featureless_rows):
        fallback_rows, fallback_hashes = _extract_short_text_features(
            texts, featureless_rows
        )
        insert_indices = np.searchsorted(rows, fallback_rows)
        hashes = np.insert(hashes, insert_indices, fallback_hashes)
        rows = np.insert(rows, insert_indices, fallback_rows)
    first_indices = np.sort(
        np.unique(hashes + rows.astype(np.uint64), return_index=True)[1]
    )
    return rows[first_indices], hashes[first_indices]


def _extract_short_text_features(
    texts: TextBuffer, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for the full text and every short window of the given rows.

    In a short text, one changed byte can affect every long window. Partial windows at both ends are
    included so that all bytes have equal weight at any text length. The full-text hash distinguishes texts
    that have the same windows.
    """
    counts = texts.ends[rows] - texts.starts[rows] + SHORT_WINDOW_BYTES
    feature_rows = np.repeat(rows, counts)
    stops = expand_ranges(texts.starts[rows], counts)
    text_starts = texts.starts[feature_rows]
    text_ends = texts.ends[feature_rows]
    span_ends = np.where(stops == text_starts, text_ends, np.minimum(stops, text_ends))
    hashes = hash_spans(
        texts.data, np.maximum(stops - SHORT_WINDOW_BYTES, text_starts), span_ends
    )
    # Mix in how far the window extends past the end, so one text's suffix does not match another's prefix.
    return feature_rows, mix64(
        hashes + np.maximum(stops - text_ends, 0).astype(np.uint64)
    )


def _build_bloom_filter_chains(
    rows: np.ndarray, hashes: np.ndarray, num_rows: int
) -> pa.Array:
    feature_counts = np.bincount(rows, minlength=num_rows)
    filter_offsets = sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[rows] + expand_ranges(0, feature_counts) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    bits[
        filter_indices[:, None],
        (hashes[:, None] >> _BIT_SHIFTS).view(np.int64) & (_FILTER_BITS - 1),
    ] = True
    byte_offsets = (filter_offsets * FILTER_BYTES).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        num_rows,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(np.packbits(bits))],
    )


def _unpack_bloom_filters(chain: bytes) -> list[int]:
    return [
        int.from_bytes(chain[start : start + FILTER_BYTES])
        for start in range(0, len(chain), FILTER_BYTES)
    ]


def _compute_filter_overlap(left: list[int], right: list[int]) -> float:
    """Score each filter against its best match in the other chain, and return the mean weighted by set bits."""
    weighted_sum = total_bits = 0.0
    for chain, other_chain in ((left, right), (right, left)):
        fill_ratios = [other.bit_count() / _FILTER_BITS for other in other_chain]
        for bloom_filter in chain:
            set_bits = bloom_filter.bit_count()
            scores = (
                ((bloom_filter & other).bit_count() / set_bits - fill) / (1 - fill)
                for other, fill in zip(other_chain, fill_ratios)
            )
            best_score = max(scores, default=0.0)
            weighted_sum = weighted_sum + set_bits * best_score * (
                best_score >= _NOISE_THRESHOLD
            )
            total_bits = total_bits + set_bits
    return weighted_sum / total_bits
