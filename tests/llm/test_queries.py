"""The production queries and the pipeline, on the sample tables and on odd ones."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit, when

import corpus_pipeline
from dayweave.llm import queries, statements
from dayweave.sources.scratch import materialize
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_repeats import brute_force_remove_repeats
from tests.support import assert_rows_equal, get_query_plan


def read_sample_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.contamination_report, statements.CONTAMINATION_REPORT_SQL),
    ],
    ids=["near duplicates", "contamination"],
)
def test_queries_match_reference_sql(spark, data_root, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(data_root / "sf0.01" / f"{table}.parquet")
            ).create_view(table)
        expected = connection.sql(statement)
        result = query(spark, str(data_root / "sf0.01"))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_repeat_removal_report_matches_brute_force(spark, data_root):
    rows = read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (_, text), (doc_id, deduped, spans) in zip(
            rows, brute_force_remove_repeats(rows, 200)
        )
    ]
    assert_rows_equal(
        queries.repeat_removal_report(spark, str(data_root / "sf0.001")), expected
    )


def test_quality_classifier_predicts_held_out_labels(spark, data_root):
    labels = dict(read_sample_rows(data_root / "sf0.01", "labels", "doc_id", "quality"))
    scores = queries.quality_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 0] >= 19 * confusion[0, 1]
        and confusion[1, 1] >= 49 * confusion[1, 0]
        and confusion[0, 0] > 0
    )


def test_shard_assignments_are_balanced_and_include_checksums(spark, data_root):
    texts = dict(read_sample_rows(data_root / "sf0.1", "documents", "doc_id", "text"))
    sizes = Counter()
    for row in queries.shard_assignments(spark, str(data_root / "sf0.1")).collect():
        data = texts.pop(row.doc_id).encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data))
        sizes[row.shard] += row.size
    assert (
        not texts
        and sorted(sizes) == list(range(40))
        and max(sizes.values()) < 1.05 * sizes.total() / 40
    )


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.chat_texts])
def test_url_and_chat_queries_avoid_python_udfs_and_cross_joins(
    spark, data_root, query
):
    result = query(spark, str(data_root / "sf0.01"))
    assert not any(
        node in get_query_plan(result)
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    assert not result.isEmpty()


def write_tables(spark, data_dir, documents, labels, benchmark_items):
    source = when(col("doc_id") % 2 == 0, "even")
    lang = lit(None).cast("string")
    docs = create_df(spark, documents).withColumns(
        {"lang": lang, "source": source, "n_chars": length("text")}
    )
    with_conflicting_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )


def test_each_stage_removes_expected_documents_and_handles_edge_cases(spark, tmp_path):
    clean = [(n, generate_text(n, 120)) for n in range(60)]
    low_quality = [
        (n, generate_text(n, 120).upper().replace(" ", "!! ")) for n in range(100, 120)
    ]
    injected = [
        (200, generate_text(1, 120)),
        (201, generate_text(2, 118)),
        (202, f"{generate_text(202, 80)} {generate_text(300, 12)}"),
    ]
    labels = [(n, 1) for n, _ in clean + make_edge_case_documents()] + [
        (n, 0) for n, _ in low_quality[:15]
    ]
    write_tables(
        spark,
        tmp_path,
        clean + low_quality + injected + make_edge_case_documents(),
        labels,
        [(1, generate_text(300, 20))],
    )

    docs, id_counts = queries.read_table(spark, str(tmp_path), "documents"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_dtypes
            and docs.where("size != 'mine' OR score != 'mine'").isEmpty()
        )
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    def get_regular_doc_ids(stage_name):
        return {doc_id for doc_id in id_counts[stage_name] if doc_id in range(1_000)}

    assert get_regular_doc_ids("quality") == {*range(60), 200, 201, 202}
    assert id_counts["quality"] - id_counts["near_duplicates"] == Counter(
        [200, 201, 9008]
    )
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == Counter([202])
    assert {id_counts["mixing"][doc_id] for doc_id in range(60)} == {1, 2}
    assert id_counts["sharding"] == id_counts["mixing"]
    assert (
        docs.select("shard", "slot").distinct().count() == id_counts["mixing"].total()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
