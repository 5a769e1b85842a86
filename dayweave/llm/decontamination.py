"""Detect benchmark contamination in training documents using winnowing.

Each window of words is represented by the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same k-gram at the same offset, so joining both sides on fingerprint
finds every shared window. Each match is then extended word by word, which also removes false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from dayweave.llm.arrays import RaggedArray, find_minimizer_runs, iter_text_blocks
from dayweave.llm.rows import (
    DOCUMENT_KEY,
    join_on_document_key,
    broadcast_if_small,
    keyed,
    split_by_candidate_keys,
)
from dayweave.llm.words import PUNCTUATION_TRANSLATION, hash_ngrams, split_words
from dayweave.operators.rows import unique_column_name, join_null_safe
from dayweave.operators.sieve import BloomFilter
from dayweave.sources.scratch import materialize

_NGRAM_SIZE = 5

# A seed is a selected k-gram plus the context that a window containing it can cover: the preceding words
# in reverse order, and the words from the start of the k-gram onward.
_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "span": pa.int32(),
        "position": pa.int64(),
        "before": pa.list_(pa.binary()),
        "onward": pa.list_(pa.binary()),
    }
)
_WINNOW_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "seeds": pa.list_(_SEED_TYPE)})


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Compute the word overlap between each row of ``docs`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. Returns the document key, ``n_words``,
    ``n_hit`` (the number of words covered by a matching window), ``spans`` (their merged ranges, zero-based
    and end-exclusive) and the sorted, distinct ``item_ids`` that match.

    Null and empty texts have no words on either side. Items with a null id count toward the overlap but
    are omitted from ``item_ids``. Duplicate items count once, and duplicate documents each get a row. Other
    columns are ignored. An empty benchmark matches nothing, and empty ``docs`` produce no rows.
    """
    winnowed = benchmark.select(
        "item_id", _winnow(range(1, window + 1)).alias("found")
    ).select("item_id", "found.*")
    seeds = winnowed.select("item_id", "n_words", inline("seeds"))
    item_seeds = materialize(
        seeds.where(col("span") == least("n_words", lit(window))).drop(
            "n_words", "position"
        )
    )
    window_sizes = [row.span for row in item_seeds.select("span").distinct().collect()]
    # Almost no corpus fingerprints have a match, so prefilter them with a Bloom filter before the join.
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds, col("fingerprint")).to_numpy()
    )
    scanned = materialize(
        keyed(docs, _winnow(window_sizes, bloom_filter).alias("found")).select(
            *DOCUMENT_KEY, "found.*"
        )
    )

    hits = _extend_seed_matches(
        scanned.select(*DOCUMENT_KEY, inline("seeds")), item_seeds
    )
    report = join_null_safe(
        scanned.drop("seeds"), _merge_hit_spans(hits), DOCUMENT_KEY, "left"
    )
    array_columns = {
        name: coalesce(name, array().cast(report.schema[name].dataType))
        for name in ("spans", "item_ids")
    }
    return report.withColumns(array_columns).fillna(0, "n_hit")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows, unchanged, for which :func:`compute_benchmark_overlap` finds no overlap."""
    overlapping = compute_benchmark_overlap(docs, benchmark, window).where(
        col("n_hit") > 0
    )
    flag_col = unique_column_name(docs, "contaminated")
    contaminated = materialize(
        overlapping.select(*DOCUMENT_KEY).distinct().withColumn(flag_col, lit(True))
    )
    candidates, clean = split_by_candidate_keys(docs, contaminated)
    return clean.union(
        join_on_document_key(candidates, contaminated)
        .where(isnull(flag_col))
        .drop(flag_col)
    )


def _winnow(
    window_sizes: Sequence[int], bloom_filter: Broadcast | None = None
) -> Column:
    """Return a struct column with the word count of ``text`` and its seeds for each window size."""

    def winnow(column: pa.Array) -> pa.Array:
        blocks = []
        for texts in iter_text_blocks(column):
            words = split_words(texts, PUNCTUATION_TRANSLATION)
            offsets = words.offsets.tolist()
            results = [
                {"n_words": count, "seeds": []} for count in np.diff(offsets).tolist()
            ]
            for window_size, row, word_index, fingerprint in _iter_fingerprints(
                words.hashed(), window_sizes, bloom_filter
            ):
                start = max(
                    word_index - max(window_size - _NGRAM_SIZE, 0), offsets[row]
                )
                onward = words.between(
                    word_index, min(word_index + window_size, offsets[row + 1])
                )
                seed = (
                    fingerprint,
                    window_size,
                    word_index - offsets[row],
                    words.between(start, word_index)[::-1],
                    onward,
                )
                results[row]["seeds"].append(seed)
            blocks.append(pa.array(results, _WINNOW_RESULT_TYPE))
        return pa.concat_arrays(blocks)

    return arrow_udf(winnow, from_arrow_type(_WINNOW_RESULT_TYPE))("text")


def _iter_fingerprints(
    words: RaggedArray, window_sizes: Sequence[int], bloom_filter: Broadcast | None
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the window size, row index, word index and hash of every k-gram selected by a window."""
    ngram_hashes = {
        ngram_size: hash_ngrams(words, ngram_size)
        for ngram_size in {
            min(window_size, _NGRAM_SIZE) for window_size in window_sizes
        }
    }
    for window_size in window_sizes:
        ngram_size = min(window_size, _NGRAM_SIZE)
        runs = find_minimizer_runs(
            ngram_hashes[ngram_size],
            words.offsets[:-1],
            words.offsets[1:],
            window_size,
            window_size - ngram_size + 1,
        )
        hashes = ngram_hashes[ngram_size][runs.choice].view(np.int64) ^ window_size
        selected = np.column_stack([runs.row, runs.choice, hashes])
        if bloom_filter:
            selected = selected[
                (
                    bloom_filter.value[(hashes >> 6) % len(bloom_filter.value)]
                    >> (hashes & 63)
                )
                & 1
                == 1
            ]
        for row, word_index, fingerprint in selected.tolist():
            yield window_size, row, word_index, fingerprint


def _extend_seed_matches(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Extend fingerprint matches in both directions and return the word ranges at least one window long."""
    renamed_item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    pairs = doc_seeds.join(
        broadcast_if_small(renamed_item_seeds), ["fingerprint", "span"]
    )

    def count_matching_words(context_col: str) -> Column:
        matches = zip_with(
            context_col,
            f"item_{context_col}",
            lambda doc_word, item_word: coalesce(doc_word == item_word, lit(False)),
        )
        return array_position(array_append(matches, False), False) - 1

    start = col("position") - count_matching_words("before")
    end = col("position") + count_matching_words("onward")
    ranges = pairs.select(
        *DOCUMENT_KEY, "item_id", "span", start.alias("start"), end.alias("end")
    )
    return (
        ranges.where(col("end") - col("start") >= col("span")).drop("span").distinct()
    )


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(
        coalesce(col("start") > previous_max_end, lit(True)), col("start")
    )
    islands = hits.withColumn("opening", island_start).withColumn(
        "first", F.max("opening").over(window_spec)
    )
    spans = islands.groupBy(*DOCUMENT_KEY, col("first").alias("start")).agg(
        F.max("end").alias("end"), collect_set("item_id").alias("item_ids")
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
