"""NumPy building blocks with which a task works on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Entry n keeps the first n bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class TextBuffer(NamedTuple):
    """Texts laid end to end. A space follows each, and eight more follow the last."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray


class RaggedArray(NamedTuple):
    """A list of arrays, stored flat: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[expand_ranges(self.offsets[rows], sizes)],
            sizes_to_offsets(sizes),
        )


class MinimizerRuns(NamedTuple):
    """Runs of ``count`` consecutive windows, the first at ``start``, whose minimum lies at ``choice``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    choice: np.ndarray


def iter_text_blocks(
    column: pa.Array, block_bytes: int = 1 << 18
) -> Iterator[TextBuffer]:
    """The column's whole texts, in order, in blocks that fit the processor's cache. Null is empty."""
    nothing = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    spaced = pc.binary_join_element_wise(
        column.cast(pa.large_binary()).fill_null(nothing), space, nothing
    )
    offsets = sizes_to_offsets(pc.binary_length(spaced).to_numpy())
    firsts = np.flatnonzero(np.diff(offsets[:-1] // block_bytes, prepend=-1))
    for first, stop in pairwise([*firsts, len(column)]):
        data = spaced.buffers()[2][offsets[first] : offsets[stop]].to_pybytes()
        local = offsets[first : stop + 1] - offsets[first]
        yield TextBuffer(data + b" " * 8, local[:-1], local[1:] - 1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of the sizes starts when they are laid end to end, and then their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """All integers of each range in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def from_arrow_lists(column: pa.Array) -> RaggedArray:
    """An Arrow column of lists of numbers. Null is an empty list."""
    return RaggedArray(
        column.flatten().to_numpy(),
        sizes_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy()),
    )


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MULTIPLIER
    return values ^ (values >> np.uint64(31))


def hash_rows(sets: RaggedArray) -> np.ndarray:
    """A signed 64-bit name for each row of hashes."""
    totals = np.cumsum(np.append(np.uint64(0), sets.values))
    return mix64(np.diff(totals[sets.offsets])).view(np.int64)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """A view whose entry ``i`` is the eight bytes from ``i`` on, as a number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def hash_windows(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of byte strings of one length."""
    loads = sliding_uint64_view(data)
    hashes = np.full(len(starts), GOLDEN_RATIO_64)
    for step in range(0, length, 8):
        hashes = mix64(
            hashes ^ (loads[starts + step] & BYTE_MASKS[min(8, length - step)])
        )
    return hashes


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte strings of any lengths."""
    loads = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = (loads[starts] & BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.astype(
        np.uint64
    ) * GOLDEN_RATIO_64
    long = np.flatnonzero(lengths > 8)
    extra = (lengths[long] - 1) >> 3
    span = np.repeat(long, extra)
    step = expand_ranges(1, extra) * 8
    chunks = (
        loads[starts[span] + step] & BYTE_MASKS[np.minimum(lengths[span] - step, 8)]
    )
    np.add.at(hashes, span, mix64(chunks + step.astype(np.uint64) * GOLDEN_RATIO_64))
    return mix64(hashes)


def find_minimizer_runs(
    ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray, span: int, width: int
) -> MinimizerRuns:
    """Slide a window of ``span`` places over each row and choose the least of its first ``width`` ranks.

    Rows are the ascending ranges from ``starts`` to ``ends``. The high 32 bits of a rank count and the
    leftmost wins a tie, so the choice depends on nothing but what the window holds.
    """
    least = (ranks & ~_LOW_32_BITS_MASK) | np.arange(len(ranks), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    stops = np.maximum(ends - span + 1, starts)
    is_border = np.zeros(len(ranks) + 1, bool)
    is_border[1 : len(least)] = least[1:] != least[:-1]
    is_border[starts] = is_border[stops] = True
    borders = np.flatnonzero(is_border)
    row = np.searchsorted(starts, borders, "right") - 1
    inside = np.flatnonzero((row >= 0) & (borders < stops[row]))
    start = borders[inside]
    return MinimizerRuns(
        row[inside],
        start,
        borders[inside + 1] - start,
        (least[start] & _LOW_32_BITS_MASK).astype(np.int64),
    )
