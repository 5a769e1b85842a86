"""Executor-side helpers for :mod:`dayweave.llm.repeats`: content-defined chunking and suffix sorting.

Each window's anchor depends only on its content, so identical windows have their anchor at the same offset.
Consecutive windows that share an anchor form a chunk. A run of windows is packed into one 64-bit integer:
the first window's position in the high 32 bits, and the window count in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dayweave.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64_view,
    from_arrow_lists,
    hash_windows,
    find_minimizer_runs,
    iter_text_blocks,
    to_arrow_lists,
)
from dayweave.llm.suffix_sort import common_prefix_length, deep_shallow_argsort


class TextChunks(NamedTuple):
    """Chunks of a block of texts. ``start`` is an offset into text ``row``, and ``place`` is an offset into ``data``."""

    data: bytes
    row: np.ndarray
    start: np.ndarray
    place: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    bucket: np.ndarray


def split_into_chunks(
    column: pa.Array, length: int, anchor: int
) -> Iterator[TextChunks]:
    """Split texts into chunks. A chunk's ``bucket`` is the hash of the ``anchor`` bytes at offset ``lead``."""
    row_offset = 0
    for texts in iter_text_blocks(column, 1 << 16):
        ranks = (
            (sliding_uint64_view(texts.data) & BYTE_MASKS[min(anchor, 8)])
            ^ GOLDEN_RATIO_64
        ) * GOLDEN_RATIO_64
        rows, starts, window_counts, anchor_starts = find_minimizer_runs(
            ranks, texts.starts, texts.ends, length, length - anchor + 1
        )
        buckets = hash_windows(texts.data, anchor_starts, anchor).view(np.int64)
        yield TextChunks(
            texts.data,
            rows + row_offset,
            starts - texts.starts[rows],
            starts,
            window_counts,
            anchor_starts - starts,
            buckets,
        )
        row_offset += len(texts.starts)


def pack_runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return starts << 32 | counts


def unpack_run_boundaries(runs: RaggedArray) -> np.ndarray:
    """Return the start and end of each run, with its row index in the high 32 bits."""
    starts = runs.rows << 32 | runs.values >> 32
    return np.column_stack([starts, starts + runs.values % (1 << 32)])


def joined_runs(column: pa.Array) -> pa.Array:
    """Merge adjacent runs in each list of ascending runs."""
    boundaries, counts = np.unique(
        unpack_run_boundaries(from_arrow_lists(column)), return_counts=True
    )
    starts, ends = boundaries[counts == 1].reshape(-1, 2).T
    return to_arrow_lists(
        pack_runs(starts % (1 << 32), ends - starts),
        (starts >> 32).searchsorted(range(len(column) + 1)),
    )


def unique_runs(
    chunks: Sequence[bytes],
    anchor_offsets: np.ndarray,
    bucket_offsets: np.ndarray,
    length: int,
) -> RaggedArray:
    """Return, for each chunk, the runs of windows that occur in no other chunk of its bucket.

    Buckets are delimited by ``bucket_offsets``. Two suffix arrays are built from the anchors, one reading
    forwards and one backwards. A window that starts ``d`` bytes before its anchor is a duplicate if and only
    if another chunk matches for ``d`` bytes backwards and ``length - d`` forwards. Chunks that match for
    that many bytes are adjacent in the corresponding suffix array.
    """
    anchored_chunks = list(zip(chunks, anchor_offsets.tolist()))
    forward_rank, forward_lcp = _build_suffix_array(
        [chunk[anchor_offset:] for chunk, anchor_offset in anchored_chunks],
        bucket_offsets,
    )
    backward_rank, backward_lcp = _build_suffix_array(
        [chunk[:anchor_offset][::-1] for chunk, anchor_offset in anchored_chunks],
        bucket_offsets,
    )
    window_counts = np.array([len(chunk) for chunk in chunks], np.int64) - length + 1
    is_unique = np.zeros((len(chunks), window_counts.max(initial=0) + 2), bool)
    for offset in range(anchor_offsets.max(initial=-1) + 1):
        active_indices = np.flatnonzero(
            (offset <= anchor_offsets) & (anchor_offsets - offset < window_counts)
        )
        forward_groups = np.cumsum(forward_lcp < length - offset)[
            forward_rank[active_indices]
        ]
        backward_groups = np.cumsum(backward_lcp < offset)[
            backward_rank[active_indices]
        ]
        _, group_ids, counts = np.unique(
            forward_groups << 32 | backward_groups,
            return_inverse=True,
            return_counts=True,
        )
        unique_indices = active_indices[counts[group_ids] == 1]
        is_unique[unique_indices, anchor_offsets[unique_indices] - offset + 1] = True
    chunk_indices, boundaries = np.nonzero(np.diff(is_unique))
    offsets = np.searchsorted(chunk_indices[::2], np.arange(len(chunks) + 1))
    return RaggedArray(
        pack_runs(boundaries[::2], boundaries[1::2] - boundaries[::2]), offsets
    )


def _build_suffix_array(
    suffixes: list[bytes], bucket_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank and the longest common prefix (LCP) array, with -1 at the start of each bucket."""
    order, lcp = [], []
    for start, stop in pairwise(bucket_offsets.tolist()):
        bucket_order = [
            start + index for index in deep_shallow_argsort(suffixes[start:stop])
        ]
        order += bucket_order
        lcp += [
            -1,
            *(
                common_prefix_length(suffixes[left], suffixes[right])
                for left, right in pairwise(bucket_order)
            ),
        ]
    return np.argsort(order), np.array(lcp)


def find_repeated_spans(
    text_size: int, unique_window_runs: list[int], length: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by windows outside ``unique_window_runs``."""
    spans, gap_start = [], 0
    for run in [*sorted(unique_window_runs), max(text_size - length + 1, 0) << 32]:
        run_start, count = divmod(run, 1 << 32)
        if gap_start < run_start:
            span_start = (
                spans.pop()[0] if spans and spans[-1][1] >= gap_start else gap_start
            )
            spans.append((span_start, run_start - 1 + length))
        gap_start = run_start + count
    return spans
