"""Pigeonhole filter for Jaccard similarity joins (Deng, Li, Wen and Feng, 2015) on a single block of sets.

Tokens are hashed into segments, and the segment count depends on the set's size band. Two similar sets
differ in at most ``d`` tokens. If each segment has a probe depth of 0, 1 or 2 and the depths sum to ``d + 1``,
at least one segment differs in fewer tokens than its depth. Depth 1 matches identical subsets, and depth 2
also matches subsets that are one deletion apart.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from dayweave.llm.arrays import RaggedArray, expand_ranges, mix64, sizes_to_offsets

_MAX_SET_SIZE = 1 << 31


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments, with a signature per segment and a segment index per token."""

    signatures: RaggedArray
    segment_of_token: np.ndarray


class SizeBands:
    """Set size bands for a Jaccard threshold. Similar sets are compared in the larger set's band."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        upper_bounds = [4]
        while upper_bounds[-1] * threshold < _MAX_SET_SIZE:
            upper_bounds.append(int(upper_bounds[-1] * max(1.5, threshold**-2)) + 1)
        self._tops = np.array(upper_bounds)
        # Use 25% more segments than the pigeonhole bound requires, so probes can skip long posting lists.
        max_distances = self.distance(self._tops, self._tops)
        self._segments = max_distances + 1 + max_distances // 4

    def distance(
        self, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray | int:
        """Return the maximum number of tokens by which similar sets of these sizes can differ."""
        return (
            (size + other_size) * (self.whole - self.part) // (self.whole + self.part)
        )

    def band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._tops, sizes)

    def placements(self, sizes: np.ndarray) -> RaggedArray:
        """Assign each set to its own band, plus the next if it could contain a match. Empty sets get no band."""
        own_bands = self.band(sizes)
        counts = np.where(
            sizes > 0, self.band(sizes * self.whole // self.part) - own_bands + 1, 0
        )
        return RaggedArray(expand_ranges(own_bands, counts), sizes_to_offsets(counts))

    def tolerance(self, sizes: np.ndarray, band_ids: np.ndarray) -> np.ndarray:
        """Return the maximum number of tokens by which each set can differ from a match in the given band."""
        return self.distance(
            sizes, np.minimum(sizes * self.whole // self.part, self._tops[band_ids])
        )

    def cut(self, sets: RaggedArray, band_ids: np.ndarray) -> SegmentedSets:
        """Segment the sets. A signature sums a hashed segment id and its tokens, so deletion is a subtraction."""
        counts = self._segments[band_ids]
        offsets = sizes_to_offsets(counts)
        scaled = (sets.values >> np.uint64(32)) * np.repeat(
            counts.astype(np.uint64), sets.sizes
        )
        segment_ids = (scaled >> np.uint64(32)).view(np.int64) + np.repeat(
            offsets[:-1], sets.sizes
        )
        signatures = mix64(expand_ranges((band_ids + 1) << 32, counts).view(np.uint64))
        np.add.at(signatures, segment_ids, sets.values)
        return SegmentedSets(RaggedArray(signatures, offsets), segment_ids)


class _InvertedLists:
    def __init__(self, signatures: np.ndarray, holders: np.ndarray) -> None:
        order = np.argsort(signatures)
        self._signatures = signatures[order]
        self._holders = holders[order]

    def find(self, signatures: np.ndarray) -> np.ndarray:
        """Return a two-row array with the start offset and length of each signature's posting list."""
        starts = self._signatures.searchsorted(signatures)
        return np.array(
            [starts, self._signatures.searchsorted(signatures, "right") - starts]
        )

    def holders(self, posting_ranges: np.ndarray) -> np.ndarray:
        return self._holders[expand_ranges(*posting_ranges)]


def allocate_probe_depths(
    first_costs: np.ndarray, second_costs: np.ndarray, total_depth: int
) -> np.ndarray:
    """Greedily allocate ``total_depth`` across segments, always taking the cheapest next increment."""
    marginal_costs = np.concatenate(
        [first_costs, np.maximum(first_costs, second_costs)]
    )
    return np.bincount(
        np.argsort(marginal_costs, kind="stable")[:total_depth] % len(first_costs),
        minlength=len(first_costs),
    )


class SegmentIndex:
    """An inverted index of segment subsets and their one-deletion neighbourhoods."""

    def __init__(self, sets: RaggedArray, bands: SizeBands) -> None:
        self._bands, self._sizes = bands, sets.sizes
        band_assignments = bands.placements(self._sizes)
        banded_sets = sets.take(band_assignments.rows)
        signatures, segment_ids = bands.cut(banded_sets, band_assignments.values)
        self._subsets = _InvertedLists(
            signatures.values, band_assignments.rows[signatures.rows]
        )
        self._deletions = _InvertedLists(
            signatures.values[segment_ids] - banded_sets.values,
            band_assignments.rows[banded_sets.rows],
        )
        self._vocabulary, token_ids = np.unique(sets.values, return_inverse=True)
        self._numbered = RaggedArray(token_ids, sets.offsets)

    def candidates(self, tokens: np.ndarray) -> np.ndarray:
        """Return candidate set indices, including every set that is similar to ``tokens`` and no larger."""
        size, bands = len(tokens), self._bands
        (signatures, _), segment_ids = bands.cut(
            RaggedArray(tokens, np.array([0, size])), bands.band(np.array([size]))
        )
        exact_hits = self._subsets.find(signatures)
        superset_hits = self._deletions.find(signatures)
        subset_hits = self._subsets.find(signatures[segment_ids] - tokens)
        neighbour_counts = superset_hits[1] + np.bincount(
            segment_ids, subset_hits[1], len(signatures)
        )
        depths = allocate_probe_depths(
            exact_hits[1], neighbour_counts, bands.distance(size, size) + 1
        )
        is_candidate = np.zeros(len(self._sizes), bool)
        is_candidate[
            self._subsets.holders(
                np.hstack(
                    [exact_hits[:, depths > 0], subset_hits[:, depths[segment_ids] > 1]]
                )
            )
        ] = True
        is_candidate[self._deletions.holders(superset_hits[:, depths > 1])] = True
        return np.flatnonzero(
            is_candidate
            & (self._sizes <= size)
            & (self._sizes * bands.whole >= size * bands.part)
        )

    def verified(self, tokens: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``tokens`` meets the threshold."""
        positions = np.minimum(
            self._vocabulary.searchsorted(tokens), len(self._vocabulary) - 1
        )
        in_query = np.zeros(len(self._vocabulary), np.int32)
        in_query[positions[self._vocabulary[positions] == tokens]] = 1
        candidate_sets = self._numbered.take(candidates)
        intersection_sizes = np.add.reduceat(
            in_query[candidate_sets.values], candidate_sets.offsets[:-1], dtype=np.int64
        )
        return candidates[
            intersection_sizes * self._bands.whole
            >= (len(tokens) + candidate_sets.sizes - intersection_sizes)
            * self._bands.part
        ]


class SimilarityJoinBlock:
    """A self-joined block of indexed sets whose connected components merge further as probe sets link them.

    Already connected pairs skip verification, so near-duplicates cost far less than an all-pairs comparison.
    """

    def __init__(
        self, sets: RaggedArray, components: Sequence[tuple], bands: SizeBands
    ) -> None:
        self._index = SegmentIndex(sets, bands)
        self._names = sorted(set(components))
        self._numbers = {label: index for index, label in enumerate(self._names)}
        self._component_of_set = np.array(
            [self._numbers[label] for label in components]
        )
        self._roots = np.arange(len(self._names))
        for index, component in enumerate(components):
            self.link(component, [sets.row(index)])

    def link(self, component: tuple, sets: Iterable[np.ndarray]) -> tuple:
        """Probe with one component's sets and merge matches. Return its root, or ``component`` if it has none."""
        root = (
            self._roots[self._numbers[component]] if component in self._numbers else -1
        )
        for tokens in sets:
            candidates = self._index.candidates(tokens)
            unconnected = candidates[
                self._roots[self._component_of_set[candidates]] != root
            ]
            matches = (
                self._index.verified(tokens, unconnected)
                if len(unconnected)
                else unconnected
            )
            if len(matches):
                merge_mask = np.isin(
                    self._roots, self._roots[self._component_of_set[matches]]
                ) | (self._roots == root)
                root = self._roots[merge_mask] = merge_mask.argmax()
        return self._names[root] if root >= 0 else component

    def root(self, component: tuple) -> tuple:
        """Return the block's smallest component connected to ``component``, which must be in the block."""
        return self._names[self._roots[self._numbers[component]]]
