"""Document quality scoring with a factorisation machine.

The features are hashed words, text statistics and hashed metadata. The model learns low-rank interactions
among all three, for example that repetition matters less in short texts.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
)

from dayweave.llm.arrays import (
    RaggedArray,
    TextBuffer,
    from_arrow_lists,
    sizes_to_offsets,
    iter_text_blocks,
    to_arrow_lists,
)
from dayweave.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from dayweave.llm.words import (
    WHITESPACE_TRANSLATION,
    WordSpans,
    build_shingle_sets,
    split_words,
)
from dayweave.sources.scratch import materialize

log = logging.getLogger(__name__)

_NUM_WORD_FEATURES = 1 << 14
_NUM_METADATA_FEATURES = 1 << 8
_NUM_STATISTICS = 14
_STATISTICS_OFFSET = _NUM_WORD_FEATURES + _NUM_METADATA_FEATURES
_BIAS_INDEX = _STATISTICS_OFFSET + _NUM_STATISTICS

# Byte classes: uppercase letters, digits, sentence punctuation, other symbols, newlines and other whitespace.
_BYTE_CLASS_PATTERNS = [
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,]",
    rb"[^a-z\s\x80-\xff]",
    rb"\n",
    rb"\s",
]
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            class_id
            for class_id, pattern in enumerate(_BYTE_CLASS_PATTERNS)
            if re.match(pattern, bytes([byte]))
        ),
        len(_BYTE_CLASS_PATTERNS),
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its feature scaling, metadata expressions and training set size."""

    machine: FactorisationMachine
    centres: np.ndarray
    scales: np.ndarray
    metadata: Sequence[Column]
    n_examples: int

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

        Each text is scored independently and in full, without a shuffle. Null text is treated as empty, and
        null metadata is treated as its own category.
        """
        scored = docs.withColumn("score", self._probability())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Filter to rows scoring at least ``threshold``. A model with no training examples keeps all rows."""
        if not self.n_examples:
            log.warning("No label names a document, so all documents are kept")
            return docs
        return docs.filter(self._probability() >= threshold)

    def _probability(self) -> Column:
        model = self.machine
        means = self.centres
        scales = self.scales

        def predict_probability(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            blocks = (
                _standardize_features(features, means, scales)
                for features in _iter_feature_blocks(texts, metadata)
            )
            return pa.array(
                np.concatenate([model.probabilities(features) for features in blocks])
            )

        return arrow_udf(predict_probability, "double")(
            "text", _hash_metadata(self.metadata)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    max_examples: int = 8_000,
    rank: int = 4,
    penalty: float = 1e-3,
) -> QualityModel:
    """Fit a model that predicts ``labels`` (``doc_id``, binary ``label``) from ``text`` and ``metadata``.

    Each ``metadata`` expression is a categorical feature. Training uses at most ``max_examples`` labelled
    documents, sampled by id hash, and collects their features to the driver rather than their text. Null
    and unmatched labels are ignored, multiple labels for a document are averaged, and rows are
    deduplicated. With no training examples, every score is 0.5.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    inputs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    features_col = arrow_udf(
        _build_feature_lists, "columns array<int>, values array<float>"
    )("text", "metadata")
    labelled_features = materialize(
        inputs.join(broadcast(sampled_labels), "doc_id").select(
            "doc_id", "label", features_col.alias("row")
        )
    )
    # Reapply the limit because multiple texts may share an id.
    training_sample = (
        labelled_features.distinct()
        .orderBy(xxhash64("doc_id", "row"))
        .limit(max_examples)
    )
    examples = training_sample.select("label", "row.*").toArrow()

    columns, values = (
        from_arrow_lists(examples[name].combine_chunks())
        for name in ("columns", "values")
    )
    features = SparseRows(columns.values, values.values, columns.offsets)
    means, scales = _compute_scaling_stats(features)
    penalties = np.append(np.full(_BIAS_INDEX, penalty), 0.0)
    model = fit_factorisation_machine(
        _standardize_features(features, means, scales),
        examples["label"].to_numpy(),
        penalties,
        rank,
    )
    return QualityModel(model, means, scales, metadata, len(examples))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(
        *(
            pmod(value, lit(_NUM_METADATA_FEATURES)) + _NUM_WORD_FEATURES
            for value in hashes
        )
    ).cast("array<long>")


def _compute_scaling_stats(features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation, the latter floored so near-constant ones cannot dominate."""
    means = np.zeros(_BIAS_INDEX + 1)
    scales = np.ones(_BIAS_INDEX + 1)
    is_statistic = (features.columns >= _STATISTICS_OFFSET) & (
        features.columns < _BIAS_INDEX
    )
    statistics = features.values[is_statistic].reshape(-1, _NUM_STATISTICS)
    if len(statistics):
        means[_STATISTICS_OFFSET:_BIAS_INDEX] = statistics.mean(axis=0)
        scales[_STATISTICS_OFFSET:_BIAS_INDEX] = np.maximum(
            statistics.std(axis=0), 0.15
        )
    return means, scales


def _standardize_features(
    features: SparseRows, means: np.ndarray, scales: np.ndarray
) -> SparseRows:
    return features._replace(
        values=(features.values - means.take(features.columns))
        / scales.take(features.columns)
    )


def _build_feature_lists(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    def to_struct_array(features: SparseRows) -> pa.Array:
        fields = features.columns.astype(np.int32), features.values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [to_arrow_lists(field, features.offsets) for field in fields],
            ["columns", "values"],
        )

    return pa.concat_arrays(
        [
            to_struct_array(features)
            for features in _iter_feature_blocks(texts, metadata)
        ]
    )


def _iter_feature_blocks(
    text_column: pa.Array, metadata: pa.Array
) -> Iterator[SparseRows]:
    categories = from_arrow_lists(metadata).values.reshape(len(text_column), -1)
    row_offset = 0
    for texts in iter_text_blocks(text_column):
        yield _extract_features(
            texts, categories[row_offset : row_offset + len(texts.starts)]
        )
        row_offset += len(texts.starts)


def _extract_features(texts: TextBuffer, categories: np.ndarray) -> SparseRows:
    """Build a sparse row per text: hashed term frequencies, one-hot categories, statistics and a bias term."""
    words = split_words(texts, WHITESPACE_TRANSLATION)
    num_texts = len(texts.starts)
    word_hashes = words.hashed()
    word_columns = word_hashes.values.view(np.int64) & (_NUM_WORD_FEATURES - 1)
    flat_indices, term_counts = np.unique(
        word_hashes.rows * _NUM_WORD_FEATURES + word_columns, return_counts=True
    )
    row_indices = flat_indices // _NUM_WORD_FEATURES
    term_freqs = RaggedArray(
        term_counts / word_hashes.sizes[row_indices],
        np.searchsorted(row_indices, np.arange(num_texts + 1)),
    )

    fixed_columns = np.hstack(
        [
            categories,
            np.tile(np.arange(_STATISTICS_OFFSET, _BIAS_INDEX + 1), (num_texts, 1)),
        ]
    )
    fixed_values = np.hstack(
        [
            np.ones(categories.shape),
            _compute_text_statistics(texts, words, word_hashes, term_freqs),
            np.ones((num_texts, 1)),
        ]
    )
    insert_positions = np.repeat(term_freqs.offsets[1:], fixed_columns.shape[1])
    return SparseRows(
        np.insert(
            flat_indices & (_NUM_WORD_FEATURES - 1),
            insert_positions,
            fixed_columns.ravel(),
        ),
        np.insert(term_freqs.values, insert_positions, fixed_values.ravel()),
        sizes_to_offsets(term_freqs.sizes + fixed_columns.shape[1]),
    )


def _compute_text_statistics(
    texts: TextBuffer,
    words: WordSpans,
    word_hashes: RaggedArray,
    term_freqs: RaggedArray,
) -> np.ndarray:
    """Compute per-text statistics, roughly in [0, 1]. Ratios are smoothed to reduce noise from short texts."""
    byte_classes = np.frombuffer(texts.data.translate(_BYTE_CLASS_LOOKUP), np.uint8)[
        : texts.ends[-1] + 1
    ]
    byte_counts = [
        np.add.reduceat(byte_classes == class_id, texts.starts, dtype=np.int32)
        for class_id in range(len(_BYTE_CLASS_PATTERNS))
    ]
    word_lengths = words.ends - words.starts
    num_words = word_hashes.sizes

    def count_per_text(word_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(word_mask), word_hashes.offsets))

    repeats_previous = np.append(
        False, word_hashes.values[1:] == word_hashes.values[:-1]
    )
    repeats_previous[word_hashes.offsets[:-1][num_words > 0]] = False
    word_counts = [
        count_per_text(word_lengths <= 3),
        count_per_text(word_lengths >= 15),
        count_per_text(repeats_previous),
        num_words - term_freqs.sizes,
        np.maximum(num_words - 2 - build_shingle_sets(word_hashes, 3).sizes, 0),
        np.maximum(
            num_words
            * np.bincount(term_freqs.rows, term_freqs.values**2, len(num_words))
            - 1,
            0,
        ),
    ]
    num_bytes = texts.ends - texts.starts
    smoothed_ratios = [
        *(count / (num_bytes + 50) for count in byte_counts),
        *(count / (num_words + 10) for count in word_counts),
    ]
    return np.column_stack(
        [
            *np.sqrt(smoothed_ratios),
            np.log1p(num_words) / 10,
            np.log1p(num_bytes / (num_words + 1)) / 5,
        ]
    )
