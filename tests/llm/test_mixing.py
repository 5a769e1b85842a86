from collections import Counter
from itertools import accumulate

import pytest

from dayweave.llm.mixing import mix_sources, explode_mix
from dayweave.llm.queries import build_production_mix
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_caps_and_redistributes_targets_and_interleaves_sources_proportionally(spark):
    sources = ["B"] * 20 + ["a"] * 300 + ["é"] * 180 + [None] * 100
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id % 2 * 10), source)
        for doc_id, source in enumerate(sources)
    ]
    mix = build_production_mix(
        create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)
    ).collect()

    # Of the 9,000-word budget, B and null are capped at twice their size. The rest is split 1:2 until é is also capped.
    targets = {"B": 400, "a": 3_000, "é": 3_600, None: 2_000}
    assert {row.source: row.target for row in mix} == pytest.approx(targets)
    assert all(
        row.taken == row.size * len(row.positions) <= 2 * row.size for row in mix
    )
    stream = sorted(
        (position, row.size, row.source) for row in mix for position in row.positions
    )
    assert [sample[0] for sample in stream] == [
        0,
        *accumulate(sample[1] for sample in stream),
    ][:-1]
    words_by_source = Counter()
    for _, size, source in stream:
        words_by_source[source] += size
        assert all(
            abs(words_by_source[name] - words_by_source.total() * target / 9_000) <= 30
            for name, target in targets.items()
        )
    assert 9_000 - 15 < words_by_source.total() <= 9_000

    assert_rows_equal(
        build_production_mix(
            create_df(spark, rows[::-1], SOURCED_DOCUMENTS_SCHEMA).repartition(5)
        ),
        mix,
    )


def test_handles_edge_case_rows_unweighted_sources_and_budget_exceeding_all_caps(spark):
    rows = [(*row, "odd") for row in make_edge_case_documents()] + [
        (9004, "One", "unlisted"),
        (2, None, "wordless"),
    ]
    weights = create_df(
        spark,
        [("odd", 1.0), ("odd", 1.0), ("wordless", 5.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mix = mix_sources(
        with_conflicting_columns(create_df(spark, rows, SOURCED_DOCUMENTS_SCHEMA)),
        weights,
        budget_share=10,
        max_epochs=3,
    )
    sizes = [len((text or "").encode().split()) for _, text, _ in rows]
    expected = [
        (row[0], size, 3 * size * (row[2] == "odd"), "mine")
        for row, size in zip(rows, sizes)
    ]
    assert_rows_equal(mix.select("doc_id", "size", "taken", "total"), expected)
    assert explode_mix(mix).count() == 3 * len(make_edge_case_documents())


def test_empty_input_returns_no_rows(spark):
    assert (
        build_production_mix(create_df(spark, [], SOURCED_DOCUMENTS_SCHEMA)).collect()
        == []
    )
