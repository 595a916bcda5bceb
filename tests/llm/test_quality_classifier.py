"""Tests for the boosted trees and the quality classifier's accuracy on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gapmart.llm import quality_classifier, queries
from gapmart.llm.boosting import BoostedTrees, fit_forest
from gapmart.llm.quality_classifier import classify, train_classifier
from gapmart.llm.text_statistics import compute_text_statistics
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_rows, write_tables

LABELS_SCHEMA = "doc_id long, quality int"


def predict_probability(forest: BoostedTrees, row: np.ndarray) -> float:
    margin = forest.prior
    for features, thresholds, leaves in zip(*forest[:3]):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    return 1 / (1 + np.exp(-margin))


def test_trees_learn_nonlinear_boundary_and_match_reference_traversal():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    forest = fit_forest(features[:3000], labels[:3000])
    probabilities = forest.probabilities(features[3000:])
    assert ((probabilities > 0.5) == labels[3000:]).mean() > 0.95
    assert probabilities[-20:] == pytest.approx(
        [predict_probability(forest, row) for row in features[-20:]]
    )


def test_text_statistics_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, "x", "a a b\na a b\n", "b a a b."]
    ]
    batch_stats = compute_text_statistics(texts)
    assert np.isfinite(batch_stats).all() and not batch_stats[0].any()
    assert (
        batch_stats == np.vstack([compute_text_statistics([text]) for text in texts])
    ).all()


def test_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    scores = collect_sorted_rows(queries.quality_scores(spark, sample))
    labels = dict(read_rows(sample, "labels", "doc_id", "quality"))
    predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    }
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in predictions
                    if labels[doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = [
        (doc_id, label ^ (doc_id in predictions)) for doc_id, label in labels.items()
    ]
    doc_rows = read_rows(sample, "documents", "doc_id", "text")
    data_dir = write_tables(spark, tmp_path, documents=doc_rows, labels=flipped_labels)
    assert collect_sorted_rows(queries.quality_scores(spark, data_dir)) == scores


@pytest.mark.parametrize(
    "labels", [[], [(3, 1)], [(3, 1), (3, 0), (4, 1), (5, None), (None, 1), (99, 0)]]
)
def test_scores_edge_case_rows_with_few_or_no_labels(spark, labels):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long text " * 400_000]),
        (3, "x"),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    scores = collect_sorted_rows(
        classify(
            docs_df, train_classifier(docs_df, make_df(spark, LABELS_SCHEMA, labels))
        )
    )
    assert len(scores) == len(rows) and scores[0][1:] == scores[1][1:]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scores
    )


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_forest", lambda features, labels: len(features)
    )
    docs_df = spark.range(3000).select(
        col("id").alias("doc_id"), lit("a").alias("text")
    )
    labels_df = docs_df.withColumn("quality", lit(1))
    assert train_classifier(docs_df, labels_df, max_training_rows=100) == 100
