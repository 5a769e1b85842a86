"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dayweave.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    TextBuffer,
    hash_spans,
    mix64,
    iter_text_blocks,
)


def _build_translation_table(separator: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return re.sub(separator, b" ", bytes(range(256)).lower())


# Split words on ASCII whitespace or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TRANSLATION = _build_translation_table(rb"[ \t-\r]")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[^a-z0-9\x80-\xff]")


class WordSpans(NamedTuple):
    """The byte range of every word in ``data``. The spans for text ``i`` start at index ``offsets[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashed(self) -> RaggedArray:
        return RaggedArray(hash_spans(self.data, self.starts, self.ends), self.offsets)

    def between(self, start: int, stop: int) -> list[bytes]:
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )


def split_words(texts: TextBuffer, translation_table: bytes) -> WordSpans:
    data = texts.data.translate(translation_table)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    return WordSpans(
        data,
        starts,
        ends,
        np.append(np.searchsorted(starts, texts.starts), len(starts)),
    )


def hash_ngrams(words: RaggedArray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each hashed word, truncated at the end of its text."""
    hashes = words.values.copy()
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(len(hashes))
    for step in range(1, size):
        np.copyto(
            hashes[:-step],
            hashes[:-step] * GOLDEN_RATIO_64 + words.values[step:],
            where=remaining[:-step] > step,
        )
    return mix64(hashes)


def build_shingle_sets(words: RaggedArray, size: int) -> RaggedArray:
    """Return each text's sorted, distinct ``size``-word shingle hashes. Shorter non-empty texts yield one shingle."""
    hashes = hash_ngrams(words, size)
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - size + 1, 1), 0)
    keep_mask = np.zeros(len(hashes), bool)
    for start, count in zip(words.offsets.tolist(), counts.tolist()):
        hashes[start : start + count].sort()
        keep_mask[start : start + count] = True
    keep_mask[1:] &= hashes[1:] != hashes[:-1]
    keep_mask[words.offsets[:-1][counts > 0]] = True
    indices = np.flatnonzero(keep_mask)
    return RaggedArray(hashes[indices], np.searchsorted(indices, words.offsets))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""

    def count(column: pa.Array) -> pa.Array:
        counts = [
            np.diff(split_words(texts, WHITESPACE_TRANSLATION).offsets)
            for texts in iter_text_blocks(column)
        ]
        return pa.array(np.concatenate(counts))

    return arrow_udf(count, "long")(text)
