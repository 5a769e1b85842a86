import random
import re
from itertools import groupby

from dayweave.llm import rows as row_helpers
from dayweave.llm.decontamination import compute_benchmark_overlap, drop_contaminated
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(rows, items):
    def tokenize(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    ngram_index = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        runs = [
            list(positions)
            for is_match, positions in groupby(
                range(len(tokens)), matched_positions.__contains__
            )
            if is_match
        ]
        yield doc_id, len(tokens), len(matched_positions), [
            (run[0], run[-1] + 1) for run in runs
        ], sorted(matched_ids - {None})


def assert_matches_brute_force(spark, rows, items):
    overlaps = compute_benchmark_overlap(
        with_conflicting_columns(create_df(spark, rows)),
        with_conflicting_columns(create_df(spark, items, ITEMS_SCHEMA)),
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row.item_ids)
        for row in overlaps
    ]
    assert_rows_equal(actual, brute_force_contamination(rows, items))


def test_finds_all_shared_ngrams_and_ignores_shorter_overlaps(spark):
    item_words = words(1, 40)
    items = [
        (10, " ".join(item_words)),
        (10, " ".join(item_words)),
        (2, "-".join(item_words[5:25])),
        (3, "ONE"),
        (4, generate_text(4, 7)),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, generate_text(9010, 12)),
        (7, generate_text(9008, 30)),
        (8, generate_text(1009, 3)),
    ]
    texts = [
        f"x {' '.join(item_words[start : start + length])} y"
        for start in range(31)
        for length in (9, 10)
    ]
    texts += [
        ",\n".join(item_words).replace("k", "K"),
        generate_text(4, 6),
        generate_text(4, 7) + " " + generate_text(4, 7),
        " ".join(item_words[:5]),
    ]
    texts += [" ".join(item_words[5:10])]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], items
    )


def test_handles_repetitive_texts_with_tied_hashes_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(row_helpers, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("aab", k=rng.randint(8, 60))) for _ in range(70)]
    assert_matches_brute_force(
        spark,
        list(enumerate(texts[5:] + ["a " * 50])),
        list(enumerate(texts[:5] + ["a " * 11])),
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "some item")])
    assert_matches_brute_force(spark, [(1, "some text")], [])


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    rows = [
        (1, "clean"),
        (1, "a secret answer"),
        (None, "the Secret, answer"),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    clean_df = drop_contaminated(
        with_conflicting_columns(create_df(spark, rows)),
        create_df(spark, [(1, "secret answer")], ITEMS_SCHEMA),
    )
    assert_rows_equal(
        clean_df,
        with_conflicting_columns(create_df(spark, [rows[0], *rows[3:]])).collect(),
    )
