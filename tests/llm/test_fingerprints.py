from collections import Counter

from dayweave.llm.fingerprints import (
    ENTROPY_TERMS,
    FILTER_BYTES,
    WINDOW_BYTES,
    compute_entropy_classes,
    fingerprint,
    fingerprint_similarity,
    rank_entropies,
)
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_entropy_classes(data):
    windows = (
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    )
    return [
        sum(ENTROPY_TERMS[count] for count in Counter(window).values())
        for window in windows
    ]


def test_rolling_entropy_matches_brute_force():
    data = (generate_text(1, 100) + "\0" * 70 + "ab" * 40).encode()
    expected = brute_force_entropy_classes(data)
    assert compute_entropy_classes(data)[: len(expected)].tolist() == expected


def test_rarer_entropies_rank_first_and_no_window_crosses_documents(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)] + [
        (None, None)
    ]
    counts = Counter(
        entropy_class
        for _, text in rows
        for entropy_class in brute_force_entropy_classes((text or "").encode())
    )
    ranks = rank_entropies(create_df(spark, rows))
    assert sorted(counts, key=ranks.__getitem__) == sorted(
        counts, key=lambda entropy_class: (counts[entropy_class], entropy_class)
    )


def test_similarity_increases_with_text_overlap(spark):
    text = generate_text(1, 6_000)
    other = generate_text(2, 6_000)
    half, fifth = len(text) // 2, len(text) // 5
    variants = [
        text,
        text[half:] + text[:half],
        text[:half] + other[:half],
        other[fifth:] + text[-fifth:],
        other,
        "",
    ]
    pairs = create_df(
        spark, [(text, variant) for variant in variants], "text string, variant string"
    )
    ranks = rank_entropies(pairs)
    left = fingerprint("text", ranks)
    right = fingerprint("variant", ranks)
    scores = pairs.select(
        fingerprint_similarity(left, right), fingerprint_similarity(right, left)
    ).collect()
    assert all(
        abs(forward_score - reverse_score) < 1e-12
        for forward_score, reverse_score in scores
    )
    identical, reordered, half_overlap, tail_overlap, unrelated, empty = (
        score for score, _ in scores
    )
    assert (
        identical
        == 1
        > reordered
        > half_overlap
        > 0.4
        > tail_overlap
        > 0.08
        > unrelated
        >= empty
        == 0
    )


def test_short_and_repetitive_texts_match_edited_copies_but_not_unrelated_texts(spark):
    source, other = (
        generate_text(seed, 40).encode("ascii", "ignore").decode() for seed in (1, 2)
    )
    texts = [source[:length] for length in (5, 12, 31, 32, 40, 69)]
    rows = [
        (
            text,
            f"{text[: len(text) // 2]}#{text[len(text) // 2 + 1 :]}",
            other[-len(text) :],
        )
        for text in texts
    ]
    rows.append(("ab" * 100, "ab" * 101, other))
    triplets = create_df(spark, rows, "text string, edited string, unrelated string")
    ranks = rank_entropies(triplets)
    text, edited, unrelated = (fingerprint(name, ranks) for name in triplets.columns)
    for edited_score, unrelated_score in triplets.select(
        fingerprint_similarity(text, edited), fingerprint_similarity(text, unrelated)
    ).collect():
        assert 1 > edited_score > 0.25 > 0.05 > unrelated_score


def test_fingerprint_depends_only_on_text(spark):
    docs = with_conflicting_columns(
        create_df(spark, make_edge_case_documents() + make_edge_case_documents()[::-1])
    )
    digest = fingerprint("text", rank_entropies(docs))
    rows = docs.select("text", digest, fingerprint_similarity(digest, digest)).collect()
    distinct_rows = {(text or "", bytes(value), score) for text, value, score in rows}
    assert (
        len(distinct_rows)
        == len({text for text, _, _ in distinct_rows})
        == len({value for _, value, _ in distinct_rows})
    )
    for text, value, score in distinct_rows:
        assert (score, bool(value), len(value) % FILTER_BYTES) == (1, bool(text), 0)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [])
    assert (
        empty_df.select(fingerprint("text", rank_entropies(empty_df))).collect() == []
    )
