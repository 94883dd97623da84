"""Tests for the quality model: preference learning, quantile thresholds and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import quality, queries
from tallyloom.llm.logistic import fit_logistic, sigmoid
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id bigint, label int"


def test_held_out_accuracy(spark, larger_dir):
    predictions = queries.quality_scores(spark, larger_dir).join(
        queries.read(spark, larger_dir, "labels"), "doc_id"
    )
    accuracies = (
        predictions.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(accuracies) == 2 and all(accuracy >= 0.95 for _, accuracy in accuracies)


def test_held_out_labels_are_excluded_from_training(spark, larger_dir):
    labels = queries.training_labels(spark, larger_dir, "quality")
    assert (
        labels.filter("crc32(string(doc_id)) % 5 = 0").isEmpty()
        and labels.count() > 250
    )


def test_pairwise_logistic_regression_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < sigmoid(differences @ true_weights)
    winner_minus_loser = np.where(first_wins[:, None], differences, -differences)
    assert fit_logistic(winner_minus_loser, np.ones(20_000)) == pytest.approx(
        true_weights, abs=0.06
    )


def test_bradley_terry_with_quantile_threshold_rejects_lowest_quality_documents(spark):
    """Document n has n // 5 * 3 all-caps words; only even-numbered documents appear in the training pairs."""
    features = quality.extract_corpus_features(
        create_documents_df(
            spark, (generate_text(60, n) + " WOW!!" * (n // 5 * 3) for n in range(100))
        )
    )
    pairs = create_df(
        spark,
        [(n, n + step) for n in range(0, 80, 2) for step in (10, 20)],
        "winner bigint, loser bigint",
    )
    weights = quality.fit_bradley_terry(features, pairs)
    scored = quality.score(
        features,
        quality.QualityModel(
            weights, quality.threshold_at_quantile(features, weights, 0.25)
        ),
    )
    rejected_ids = [
        row.doc_id
        for row in scored.filter(F.col("score") < quality.PASS_SCORE).collect()
    ]
    assert 23 <= len(rejected_ids) <= 25 and min(rejected_ids) >= 60


def test_filter_drops_low_quality_and_blank_documents_and_preserves_columns(spark):
    texts = [
        *(generate_text(80, n) for n in range(20)),
        *("CLICK!! HERE!! " * n for n in range(9, 19)),
        None,
        "",
        " \n",
    ]
    docs = create_documents_df(spark, texts).withColumns(
        {"score": F.lit("mine"), "features": F.lit(1), "row": F.lit(2)}
    )
    docs = docs.union(docs.filter("doc_id = 3"))
    labels = create_df(
        spark, [(n, int(n < 20)) for n in range(0, 32, 2)], LABELS_SCHEMA
    )
    assert_same_rows(
        quality.filter_by_quality(docs, labels), docs.filter("doc_id < 20")
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "one kind"]
)
def test_filter_keeps_all_documents_when_a_label_class_is_missing(spark, labels):
    docs = create_documents_df(spark, ["some words", "MORE!! WORDS!!"])
    assert_same_rows(
        quality.filter_by_quality(docs, create_df(spark, labels, LABELS_SCHEMA)), docs
    )
