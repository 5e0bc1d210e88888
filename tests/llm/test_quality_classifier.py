from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
)
from txnrisk.llm.factorisation import FactorisationMachine, SparseRows
from txnrisk.llm.quality_classifier import (
    fit_quality_model,
    drop_low_quality,
    score_quality,
)
from txnrisk.llm.queries import quality_scores
from txnrisk.llm.tables import read_corpus_table
from txnrisk.workspace import small_table

RANDOM = np.random.default_rng(1)
DENSE = RANDOM.normal(size=(5, 6)) * (RANDOM.random((5, 6)) < 0.7)
ROWS = SparseRows.of(5, [(*np.nonzero(DENSE), DENSE[DENSE != 0])])
PARAMETERS = RANDOM.normal(size=(4, 6))


def make_labels(spark, pairs):
    return small_table(spark, pairs, "doc_id long, quality int")


def test_linear_time_score_matches_pairwise_sum():
    weights, factors = PARAMETERS[0], PARAMETERS[1:].T
    expected = [
        weights @ row
        + sum(
            factors[i] @ factors[j] * row[i] * row[j]
            for i, j in combinations(range(6), 2)
        )
        for row in DENSE
    ]
    assert FactorisationMachine(PARAMETERS).margins(ROWS) == pytest.approx(
        expected, abs=1e-5
    )


def test_gradient_matches_finite_differences():
    labels = np.array([0, 1, 1, 0, 1])

    def loss(parameters):
        margins = FactorisationMachine(parameters).margins(ROWS)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    steps = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    expected = [
        (loss(PARAMETERS + step) - loss(PARAMETERS - step)) / 2e-6 for step in steps
    ]
    assert FactorisationMachine(PARAMETERS).gradient(ROWS, labels)[
        1
    ].ravel() == pytest.approx(expected, abs=1e-6)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    docs = make_documents(spark, ["cats", "dogs"] * 200).withColumn(
        "site", F.expr("doc_id div 2 % 2")
    )
    labels = [(doc_id % 2) ^ (doc_id // 2 % 2) for doc_id in range(400)]
    model = fit_quality_model(
        docs, make_labels(spark, enumerate(labels[:300])), ["site"]
    )
    assert [
        row["predicted"] for row in collect_sorted_by_id(score_quality(docs, model))
    ] == labels


def test_edge_cases_are_scored_and_capped_fit_is_independent_of_partitioning(spark):
    rng = Random(1)
    texts = [
        random_text(rng, 80).replace(" ", "### " if doc_id % 3 == 0 else " ")
        for doc_id in range(90)
    ]
    docs = make_documents(spark, [*texts, *EDGE_CASE_TEXTS, random_text(rng, 200_000)])
    edge_case_labels = [(1, 1), (None, 0), (91, None), (92, 7), (999, 0)]
    labels = make_labels(
        spark,
        [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)] + edge_case_labels,
    )
    model, repartitioned_model = (
        fit_quality_model(df, labels, max_rows=60, max_values=4000)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(
        model.machine.parameters, repartitioned_model.machine.parameters
    )
    rows = collect_sorted_by_id(score_quality(docs, model))
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert [row["predicted"] for row in rows[:90] + rows[-1:]] == [
        int(doc_id % 3 > 0) for doc_id in range(90)
    ] + [1]
    filtered_docs = drop_low_quality(docs.union(docs), model)
    assert (filtered_docs.columns, filtered_docs.count()) == (
        docs.columns,
        2 * sum(row["predicted"] for row in rows),
    )


def test_keeps_all_documents_when_no_labels_match(spark):
    model = fit_quality_model(make_documents(spark, []), make_labels(spark, [(1, 0)]))
    assert [
        tuple(row)
        for row in score_quality(make_documents(spark, ["x"]), model).collect()
    ] == [(0, 0.5, 1)]
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_held_out_recall_meets_per_class_threshold(spark, small_data):
    labels = {
        row.doc_id: row.quality
        for row in read_corpus_table(spark, small_data, "labels").collect()
    }
    rows = [
        row
        for row in quality_scores(spark, small_data).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= min_recall
        )
