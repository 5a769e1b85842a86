from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dayweave.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from dayweave.llm.quality import fit_quality_model
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
ROWS = SparseRows(
    np.array([0, 2, 3, 1, 3]), np.array([1.0, -0.5, 2.0, 0.3, 1.0]), np.array([0, 3, 5])
)


def test_linear_time_score_matches_pairwise_sum():
    weights, *factors = np.random.default_rng(1).normal(size=(4, 4))
    factors, entries = np.array(factors), list(zip(ROWS.columns[:3], ROWS.values[:3]))
    logit = sum(weights[column] * value for column, value in entries)
    logit += sum(
        factors[:, i] @ factors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    assert FactorisationMachine(weights, factors).probabilities(ROWS)[
        0
    ] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradient_matches_finite_differences():
    parameters = np.random.default_rng(2).normal(0, 0.5, size=(3, 4))
    labels = np.array([1.0, 0.0])

    def log_loss(values):
        probabilities = FactorisationMachine(values[0], values[1:]).probabilities(ROWS)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    steps = np.eye(12).reshape(12, 3, 4) * 1e-6
    numerical_gradient = [
        (log_loss(parameters + step) - log_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = FactorisationMachine(parameters[0], parameters[1:]).gradient(
        ROWS, labels
    )
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_learns_nonlinear_xor_interaction():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    assert fit_factorisation_machine(
        rows, labels, np.full(4, 1e-3), rank=4
    ).probabilities(rows) == pytest.approx(labels, abs=0.1)


def test_rejects_unlabelled_low_quality_documents_and_scores_all_edge_cases(spark):
    # Synthetic low-quality documents are uppercase with exclamation marks between words.
    rows = [
        (
            n,
            (
                generate_text(n, 30 + n)
                if n % 3
                else generate_text(n, 30 + n).upper().replace(" ", "!! ")
            ),
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (777, 0),
        (9001, 1),
        (9009, 1),
    ]
    docs = with_conflicting_columns(create_df(spark, rows + make_edge_case_documents()))
    model = fit_quality_model(
        docs,
        create_df(spark, labels, LABELS_SCHEMA),
        [lit(None).cast("string")],
        max_examples=50,
    )

    scored = model.score(docs).collect()
    assert len(scored) == len(rows) + len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert [row.predicted for row in scored[:90]] == [int(n % 3 > 0) for n in range(90)]
    assert len({row.score for row in scored if not row.text}) == 1
    filtered_df = model.keep_good(docs)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        sum(row.predicted for row in scored),
    )


def test_scores_default_to_one_half_without_training_examples(spark):
    model = fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert (
        model.score(create_df(spark, [(1, "text"), (2, None)]))
        .select("score", "predicted")
        .collect()
        == [(0.5, 0)] * 2
    )
    assert model.score(create_df(spark, [])).collect() == []


def test_keeps_all_documents_when_no_valid_labels_match(spark, caplog):
    docs = create_df(spark, [(1, "text"), (2, None)])
    model = fit_quality_model(
        docs, create_df(spark, [(1, None), (3, 0)], LABELS_SCHEMA)
    )
    assert model.keep_good(docs).collect() == [(1, "text"), (2, None)]
    assert "all documents are kept" in caplog.text
