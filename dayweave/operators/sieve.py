"""Bloom filtering to avoid shuffling wide rows in joins where few rows match."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
)

from dayweave.operators.rows import unique_column_name

_MAX_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, with possible false positives but no false negatives.

    The bitmap has at most 2^20 words regardless of input size, so it is always safe to broadcast. The
    false positive rate rises as it fills, which affects performance but not correctness.
    """

    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, hash_col: Column) -> BloomFilter:
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
        )
        return cls(
            df.groupBy(_word_index(hash_col).alias("number")).agg(
                bit_or(bit_mask).alias("bits")
            )
        )

    def mark(self, df: DataFrame, hash_col: Column, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether the filter might contain ``hash_col``."""
        index_col = unique_column_name(df, "sieve_number")
        bits_col = unique_column_name(df, "sieve_bits")
        joined = df.join(
            broadcast(self.words.toDF(index_col, bits_col)),
            _word_index(hash_col) == col(index_col),
            "left",
        )
        is_set = bit_get(bits_col, hash_col.bitwiseAND(63).cast("int")).eqNullSafe(1)
        return joined.withColumn(flag_col, is_set).drop(index_col, bits_col)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches on ``hash_col``."""
        flag_col = unique_column_name(df, "suspect")
        flagged = self.mark(df, hash_col, flag_col)
        return flagged.filter(col(flag_col)).drop(flag_col), flagged.filter(
            ~col(flag_col)
        ).drop(flag_col)

    def to_numpy(self) -> np.ndarray:
        """Collect the bitmap as a dense 8 MB array. A hash's low 6 bits index the bit, and the next 20 the word."""
        sparse_words = self.words.toArrow()
        bitmap = np.zeros(_MAX_BITMAP_WORDS, np.int64)
        bitmap[sparse_words["number"].to_numpy()] = sparse_words["bits"].to_numpy()
        return bitmap


def _word_index(hash_col: Column) -> Column:
    return shiftright(hash_col, 6).bitwiseAND(_MAX_BITMAP_WORDS - 1)
