"""Count byte-pair encoding (BPE) tokens without materializing them."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterable, Sequence
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

# Byte-level pre-tokenization splits text into pieces; merges never cross piece boundaries.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_PIECE_LENGTH = 64
_TOMBSTONE = -1
_PLACEHOLDER_SYMBOL = "!"


class TokenCounter(dict):
    """A BPE token counter that caches the counts of recently seen pieces to avoid repeating their merges."""

    def __init__(
        self,
        merges: Iterable[tuple[bytes, bytes]],
        special_tokens: Sequence[str] = (),
        unsupported_chars: str = "",
    ) -> None:
        super().__init__()
        vocab = {bytes([byte]): byte for byte in range(256)}
        self._ranks: dict[tuple[int, int], int] = {}
        self._products: list[int] = []
        for rank, (left, right) in enumerate(merges):
            left_id, right_id, merged_id = (
                vocab.setdefault(token, len(vocab))
                for token in (left, right, left + right)
            )
            self._ranks[left_id, right_id] = rank
            self._products.append(merged_id)
        self._pieces = regex.compile(_PRETOKENIZE_PATTERN)
        self._unknown = frozenset(unsupported_chars)
        self._as_symbols = dict.fromkeys(
            map(ord, unsupported_chars), _PLACEHOLDER_SYMBOL
        )
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            regex.compile("|".join(map(regex.escape, longest_first)))
            if special_tokens
            else None
        )

    def count(self, text: str) -> int:
        parts = self._special.split(text) if self._special else [text]
        return (
            len(parts)
            - 1
            + sum(sum(map(self.__getitem__, self._split(part))) for part in parts)
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._unknown.isdisjoint(text):
            return self._pieces.findall(text)
        return [
            text[slice(*piece.span())]
            for piece in self._pieces.finditer(text.translate(self._as_symbols))
        ]

    def __missing__(self, piece: str) -> int:
        symbols = list(piece.encode())
        count = len(symbols) - self._count_merges(symbols)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = count
        return count

    def _count_merges(self, initial_symbols: list[int]) -> int:
        """Count BPE merges in O(n log n), always merging the lowest-ranked adjacent pair, leftmost first.

        The symbols form a doubly linked list between two sentinels. The heap uses lazy deletion: an
        entry whose pair has since changed is skipped when popped.
        """
        get_rank = self._ranks.get
        symbols = [_TOMBSTONE, *initial_symbols, _TOMBSTONE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            rank, pos = heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[right_pos])) != rank:
                continue
            num_merges += 1
            symbols[pos], symbols[right_pos] = self._products[rank], _TOMBSTONE
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                new_rank = get_rank((symbols[left_pos], symbols[next_pos[left_pos]]))
                if new_rank is not None:
                    heappush(heap, (new_rank, left_pos))
        return num_merges


def read_tokenizer(
    path: str | Path,
) -> tuple[list[tuple[bytes, bytes]], list[str], str]:
    """Return the ranked merges, special tokens and unsupported characters for a ``tokenizers`` byte-level BPE file.

    A relative path is resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """
    spec = json.loads(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
    )
    if not _is_supported_byte_level_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    code_point_to_byte = {
        256 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [
        tuple(token.translate(code_point_to_byte).encode("latin-1") for token in pair)
        for pair in pairs
    ]
    return (
        merges,
        [token["content"] for token in spec["added_tokens"]],
        _find_unsupported_alphanumerics(),
    )


@cache
def _find_unsupported_alphanumerics() -> str:
    """Return letters and digits that ``tokenizers`` treats as symbols because its Unicode tables predate them."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    return "".join(
        char
        for char in alphanumerics
        if len(pre_tokenize(_PLACEHOLDER_SYMBOL + char)) == 1
    )


def _is_supported_byte_level_bpe(spec: dict) -> bool:
    """Check that the spec is a byte-level BPE with no unsupported options that would affect token counts."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of each full ``text``.

    Null and empty texts count as 0. A special token such as ``<|endoftext|>`` in the text counts as one, and
    none are added. Rows are processed independently without a shuffle, so duplicates and other columns do not
    affect the result. Only the driver reads the tokenizer file.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": read_tokenizer(tokenizer_file)}
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        # Workers reuse their copy of a broadcast across tasks, so storing the counter there preserves its cache.
        worker_state = tokenizer_broadcast.value
        if "counter" not in worker_state:
            worker_state["counter"] = TokenCounter(*worker_state["tokenizer"])
        return pa.array(
            [worker_state["counter"].count(text.as_py() or "") for text in texts],
            pa.int64(),
        )

    return docs.withColumn("n_tokens", arrow_udf(count_batch, "long")("text"))
