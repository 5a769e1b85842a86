"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Multikey quicksort is fast when suffixes differ early, but rescans long common prefixes at every level.
It therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which
needs only one full comparison to insert a suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

SHALLOW_DEPTH = 80
# Number of bytes per quicksort key.
_KEY_BYTES = 16


class _TrieNode(NamedTuple):
    """A blind trie node that stores only where its suffixes diverge. Leaves list the indices of equal suffixes."""

    depth: int
    branches: dict[bytes, _TrieNode | list[int]]


def deep_shallow_argsort(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort the suffixes in ascending byte order. The sort is stable."""
    order = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_depth:
            order += _blind_trie_argsort(suffixes, indices)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in indices]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(indices, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, depth + _KEY_BYTES), (less, depth)]
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def _blind_trie_argsort(suffixes: Sequence[bytes], indices: list[int]) -> list[int]:
    trie = {b"": indices[:1]}
    for index in indices[1:]:
        _insert_suffix(trie, suffixes, index)
    order, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _TrieNode):
            stack += [
                node.branches[byte] for byte in sorted(node.branches, reverse=True)
            ]
        else:
            order += node
    return order


def _insert_suffix(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix: blind-search for the leaf with the longest common prefix and branch at the first mismatch."""
    suffix, leaf = suffixes[index], trie[b""]
    while isinstance(leaf, _TrieNode):
        leaf = leaf.branches.get(suffix[leaf.depth : leaf.depth + 1]) or next(
            iter(leaf.branches.values())
        )
    nearest = suffixes[leaf[0]]
    if nearest == suffix:
        leaf.append(index)
        return
    depth = common_prefix_length(suffix, nearest)
    branches = trie
    byte = b""
    while isinstance(node := branches[byte], _TrieNode) and node.depth < depth:
        branches = node.branches
        byte = suffix[node.depth : node.depth + 1]
    if not isinstance(node, _TrieNode) or node.depth > depth:
        node = branches[byte] = _TrieNode(depth, {nearest[depth : depth + 1]: node})
    node.branches[suffix[depth : depth + 1]] = [index]
