import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayweave.llm.repeats import remove_duplicate_substrings, rebatch_by_bucket
from dayweave.llm.suffix_sort import common_prefix_length, deep_shallow_argsort
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def brute_force_remove_repeats(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[start : start + length]
        for data in contents
        for start in range(len(data) - length + 1)
    )
    for (doc_id, _), data in zip(rows, contents):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        runs = [
            list(offsets)
            for is_duplicate, offsets in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, deduped, [(run[0], run[-1] + 1) for run in runs]


def collect_results(deduped_df):
    return [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize("bucket_pieces", [3, 2_048])
def test_substring_deduplication_matches_brute_force_for_any_bucket_size(
    spark, bucket_pieces
):
    passage = generate_text(1, 70)
    ascii_text = generate_text(2, 90).encode("ascii", "ignore").decode()
    texts = [
        *(
            f"{generate_text(10 + i, i)} {passage} {generate_text(50 + i, 30 - i)}"
            for i in range(30)
        ),
        *(
            f"<{ascii_text[:199]}>",
            f"[{ascii_text[:199]}]",
            f"({ascii_text[250:450]})",
            f"#{ascii_text[250:450]}#",
        ),
        *(
            passage[:100],
            passage[100:],
            "ab" * 101,
            "abc" * 67,
            generate_text(3, 40) * 2,
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(create_df(spark, rows)), bucket_pieces=bucket_pieces
    )
    assert_rows_equal(
        collect_results(deduped_df), brute_force_remove_repeats(rows, 200)
    )


@pytest.mark.parametrize("length", [1, 13])
def test_removes_adjacent_and_overlapping_repeats(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(60)
    ] + [(60, "c")]
    assert_rows_equal(
        collect_results(
            remove_duplicate_substrings(create_df(spark, rows), length, 40)
        ),
        brute_force_remove_repeats(rows, length),
    )


def test_overwrites_output_columns_and_preserves_others(spark):
    (row,) = remove_duplicate_substrings(
        with_conflicting_columns(create_df(spark, [(1, "xabcyabcz")])), 3
    ).collect()
    assert (row.kept, row.removed, row.packed, row.start) == (
        b"xyz",
        [(1, 4), (5, 8)],
        "mine",
        "mine",
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab" * 30]), max_size=12).map(
        b"".join
    ),
    st.sampled_from([0, 80]),
)
def test_deep_shallow_argsort_returns_suffix_array(text, shallow_depth):
    suffixes = [text[start:] for start in range(len(text) + 1)] * 2
    assert deep_shallow_argsort(suffixes, shallow_depth) == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    assert all(
        common_prefix_length(text, suffix) == len(commonprefix([text, suffix]))
        for suffix in suffixes
    )


def test_rebatching_aggregates_duplicates_across_batches_in_bounded_memory():
    def make_batch(*chunks):
        return pa.record_batch(
            {
                "content": chunks,
                "bucket": list(map(len, chunks)),
                "copies": [1] * len(chunks),
            }
        )

    def generate_batches():
        yield make_batch(b"a", b"rare")
        for _ in range(200):
            assert pa.total_allocated_bytes() - baseline_bytes < 500_000
            yield make_batch(*[b"same"] * 1_000)
        yield make_batch(b"longer")

    baseline_bytes = pa.total_allocated_bytes()
    actual = [
        list(zip(*bucket.select(["content", "copies"]).to_pydict().values()))
        for bucket in rebatch_by_bucket(generate_batches())
    ]
    assert actual == [[(b"a", 1)], [(b"rare", 1), (b"same", 200_000)], [(b"longer", 1)]]
