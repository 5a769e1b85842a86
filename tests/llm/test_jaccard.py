import random
import re
from itertools import combinations

import numpy as np
import pytest

from dayweave.llm.arrays import RaggedArray, mix64, sizes_to_offsets
from dayweave.llm.jaccard import drop_near_duplicates, find_jaccard_components
from dayweave.llm.segments import SizeBands, SegmentIndex, allocate_probe_depths
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def get_shingles(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_jaccard_matches(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    component_doc_ids = [
        [rows[index][0] for index in component if rows[index][0] is not None]
        for component in components
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, component_doc_ids)
    ]


def make_near_duplicates(seed, length, n_copies, max_edits):
    """Yield copies with random word substitutions, deletions and insertions, so many pairs are near the threshold."""
    rng = random.Random(seed)
    for _ in range(n_copies):
        tokens = words(seed, length)
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randint(0, 1)] = rng.choices(
                ["a", "b"], k=rng.randint(0, 1)
            )
        yield " ".join(tokens)


def make_near_duplicate_corpus():
    chain_words = words(5, 400)
    texts = [
        *make_near_duplicates(1, 110, 150, 4),
        *make_near_duplicates(2, 14, 25, 2),
        *make_near_duplicates(3, 900, 10, 30),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(words(6, length)) for length in range(1, 70, 2)),
        *(
            f"{generate_text(7, 60)} {generate_text(100 + suffix_length, suffix_length)}"
            for suffix_length in range(2, 30)
        ),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize("block_tokens", [300, 4_000])
def test_components_match_brute_force_regardless_of_block_size(spark, block_tokens):
    rows = make_near_duplicate_corpus()
    components = find_jaccard_components(
        with_conflicting_columns(create_df(spark, rows)), block_tokens=block_tokens
    )
    assert_rows_equal(
        components.select("doc_id", "n_shingles", "component_id"),
        brute_force_jaccard_matches(rows),
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e f g h i"),
        (2, "A  B\tC d e f g h"),
        (7, "p q r s t u v w"),
        (8, "p q r s t u v"),
        (None, "p q r s t u v"),
        (4, "twice"),
        (4, "twice"),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df,
        with_conflicting_columns(
            create_df(spark, [rows[index] for index in (1, 2, 3, 5, 7, 8)])
        ).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_jaccard_components(create_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_index_returns_exactly_the_similar_sets_no_larger_than_probe(threshold):
    rng = random.Random(1)
    token_sets = [
        {token for token in range(size) if rng.random() > drop_rate} | {1000 + size % 3}
        for size in range(1, 90)
        for drop_rate in (0, 0.03, 0.1, 0.2)
    ]
    token_hashes = [
        np.sort(mix64(np.array(list(token_set), np.uint64) + np.uint64(1)))
        for token_set in token_sets
    ]
    index = SegmentIndex(
        RaggedArray(
            np.concatenate(token_hashes), sizes_to_offsets(list(map(len, token_hashes)))
        ),
        SizeBands(threshold),
    )
    for probe_set, probe in zip(token_sets, token_hashes):
        expected = [
            set_id
            for set_id, candidate in enumerate(token_sets)
            if len(candidate) <= len(probe_set)
            and 100 * len(probe_set & candidate)
            >= round(100 * threshold) * len(probe_set | candidate)
        ]
        assert index.verified(probe, index.candidates(probe)).tolist() == expected


def test_allocation_probes_cheap_segments_deeper_to_skip_expensive_segment():
    assert allocate_probe_depths(
        np.array([0, 900, 1, 2]), np.array([1, 0, 50, 700]), 4
    ).tolist() == [2, 0, 1, 1]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SizeBands(0)
