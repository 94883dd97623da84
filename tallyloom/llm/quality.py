"""Document quality scoring from pairwise preferences.

In the Bradley-Terry model each text has a latent score, and text A is preferred to text B with probability
sigmoid(latent_a - latent_b). The latent score is linear in features of the text alone, so it is fitted by
logistic regression on the feature differences of preference pairs. Documents are then thresholded at a quantile
of the latent scores of the whole corpus.

    features = extract_corpus_features(docs)
    weights = fit_bradley_terry(features, sample_preference_pairs(labels))
    scored = score(with_features(docs), QualityModel(weights, threshold_at_quantile(features, weights, 0.2)))
"""

import math
import operator
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.logistic import fit_logistic, probability, weighted_sum
from tallyloom.llm.rows import clean_binary_labels, bounded_sample, apply_text_udf
from tallyloom.operators.joins import join_summary
from tallyloom.scratch import materialize

# Output score of a document whose latent score equals the threshold.
PASS_SCORE = 0.3
MAX_PAIRS = 50_000
N_FEATURES = 22

# Latent scores are binned at a width of 1 / 64 and clamped to [-512, 512] to bound the histogram size.
_STEPS_PER_UNIT = 64
_MAX_STEP = 512 * _STEPS_PER_UNIT

# ASCII character classes whose frequencies distinguish prose from menus, all-caps text and markup.
_CHAR_CLASSES = {
    b"A": string.ascii_uppercase,
    b"9": string.digits,
    b".": ".,;:",
    b"!": "!?",
    b"#": "#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_TABLE = b"".join(
    next(
        (
            char_class
            for char_class in _CHAR_CLASSES
            if chr(byte) in _CHAR_CLASSES[char_class]
        ),
        b" ",
    )
    for byte in range(256)
)


class QualityModel(NamedTuple):
    """Feature weights and the minimum latent score (`cut`) a document needs to pass."""

    weights: Sequence[float]
    cut: float


def text_features(text: bytes) -> list[float] | None:
    """Return length, character-class and repetition features of the whole text, or None if it has no words."""
    words = text.split()
    if not words:
        return None
    n_words = len(words)
    char_classes = text.translate(_BYTE_CLASS_TABLE)
    lines = list(filter(None, text.splitlines()))
    trigram_hashes = np.sort(
        np.fromiter(map(hash, zip(words, words[1:], words[2:], strict=False)), np.int64)
    )
    ratios = [
        char_classes.count(b"A") / len(text),
        char_classes.count(b"9") / len(text),
        *(
            min(1, char_classes.count(char_class) / n_words)
            for char_class in (b".", b"!", b"#")
        ),
        min(1, len(lines) / n_words),
        sum(map(operator.eq, words, words[1:])) / n_words,
        1 - len(set(words)) / n_words,
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]) / n_words,
        1 - len(set(lines)) / len(lines),
    ]
    return [
        math.log(n_words) / 10,
        math.log(len(text) / n_words) / 3,
        *ratios,
        *map(math.sqrt, ratios),
    ]


def with_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `features` column, which is null for null or blank text."""
    return docs.withColumn(
        "features", apply_text_udf(text_features, text_col, "array<float>")
    )


def extract_corpus_features(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize (doc_id, features) for every row, so fitting and thresholding read the texts only once."""
    return materialize(
        with_features(docs, text_col).select(
            F.col(id_col).cast("long").alias("doc_id"), "features"
        )
    )


def sample_preference_pairs(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to `max_pairs` (winner, loser) pairs from (doc_id, label). Winners have label 1, losers label 0."""
    valid_labels = clean_binary_labels(labels)
    winners, losers = (
        bounded_sample(valid_labels.filter(F.col("label") == label), max_pairs)
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (1, 0)
    )
    n_pairs = min(max_pairs, len(winners) * len(losers))
    shuffled_losers = np.random.default_rng(0).permutation(np.resize(losers, n_pairs))
    pairs = {"winner": np.resize(winners, n_pairs), "loser": shuffled_losers}
    return labels.sparkSession.createDataFrame(
        pa.table(pairs), "winner bigint, loser bigint"
    )


def fit_bradley_terry(
    features: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> list[float]:
    """Fit Bradley-Terry weights on a sample of up to `max_pairs` (winner, loser) rows.

    Pairs that reference a null, unknown or blank document are ignored. With no pairs, all weights are zero.
    If several texts share an id, the lexicographically smallest feature vector is used.
    """
    sample = bounded_sample(pairs.select("winner", "loser").dropna(), max_pairs)
    sampled_ids = sample.select(F.explode(F.array("winner", "loser")).alias("doc_id"))
    sampled_features = features.dropna().join(
        F.broadcast(sampled_ids), "doc_id", "semi"
    )
    table = (
        sampled_features.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    ids = table["doc_id"].to_numpy()
    vectors = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )
    pair_ids = np.array([column.to_numpy() for column in sample.toArrow().columns])
    winner_idx, loser_idx = np.searchsorted(
        ids, pair_ids[:, np.isin(pair_ids, ids).all(0)]
    )
    return fit_logistic(
        vectors[winner_idx] - vectors[loser_idx], np.ones(len(winner_idx)), penalty=0.1
    )


def threshold_at_quantile(
    features: DataFrame, weights: Sequence[float], rejection_rate: float
) -> float:
    """Return a latent score threshold that rejects at most `rejection_rate` of the non-blank documents.

    Near ties that share a histogram bin pass together.
    """
    bins, counts = _histogram(features, weights, [F.count("*")])
    return _threshold_below(
        bins, int((counts.cumsum() <= rejection_rate * counts.sum()).sum())
    )


def select_rejection_rate(
    features: DataFrame, weights: Sequence[float], labels: DataFrame
) -> float:
    """Return the quantile of the corpus's latent scores with the lowest misclassification cost on (doc_id, label).

    A false negative costs 1 - PASS_SCORE and a false positive costs PASS_SCORE. If several thresholds tie, their
    midpoint in latent score is used. Returns 0 unless both labels are present.
    """
    aggregations = [
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.count_if(F.col("label") == 0),
    ]
    bins, counts, positives, negatives = _histogram(
        join_summary(features, clean_binary_labels(labels), ["doc_id"]),
        weights,
        aggregations,
    )
    if not (positives.any() and negatives.any()):
        return 0.0
    costs = np.concatenate(
        [[0], np.cumsum((1 - PASS_SCORE) * positives - PASS_SCORE * negatives)]
    )
    best_idx = np.flatnonzero(costs == costs.min())
    edges = np.concatenate([[bins[0] - 1], bins, [bins[-1] + 1]])
    n_rejected = counts[bins < (edges[best_idx[0]] + edges[best_idx[-1] + 1]) / 2].sum()
    return float((n_rejected + 0.5) / counts.sum())


def fit(
    features: DataFrame, labels: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityModel:
    """Fit the weights on up to `max_pairs` pairs of labelled documents, then tune the threshold on all labels."""
    matched_labels = materialize(
        clean_binary_labels(labels).join(
            features.dropna().select("doc_id").distinct(), "doc_id", "semi"
        )
    )
    weights = fit_bradley_terry(
        features, sample_preference_pairs(matched_labels, max_pairs), max_pairs
    )
    return QualityModel(
        weights,
        threshold_at_quantile(
            features, weights, select_rejection_rate(features, weights, matched_labels)
        ),
    )


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """Replace the `features` column with a `score` from 0 to 1 that equals PASS_SCORE at the threshold.

    Identical texts get the same score, duplicate rows are preserved, and null or blank text scores 0.
    """
    return features.withColumn("score", _score(F.col("features"), model)).drop(
        "features"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fit a model on (doc_id, label) and return the passing rows unchanged. The texts are not shuffled."""
    model = fit(extract_corpus_features(docs, id_col, text_col), labels)
    packed = with_features(
        docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    )
    return score(packed, model).filter(F.col("score") >= PASS_SCORE).select("row.*")


def _score(features: Column, model: QualityModel) -> Column:
    intercept = math.log(PASS_SCORE / (1 - PASS_SCORE)) - model.cut
    return F.coalesce(
        probability(weighted_sum(features, model.weights) + intercept), F.lit(0.0)
    )


def _histogram(
    features: DataFrame, weights: Sequence[float], aggregations: Sequence[Column]
) -> list[np.ndarray]:
    """Return the non-empty latent score bins in ascending order, followed by each aggregation's per-bin values."""
    score_bin = F.round(weighted_sum(F.col("features"), weights) * _STEPS_PER_UNIT)
    clamped_bin = F.greatest(
        F.least(score_bin, F.lit(_MAX_STEP)), F.lit(-_MAX_STEP)
    ).alias("step")
    table = (
        features.filter("features IS NOT NULL")
        .groupBy(clamped_bin)
        .agg(*aggregations)
        .toArrow()
        .sort_by("step")
    )
    return [column.to_numpy() for column in table.columns]


def _threshold_below(bins: np.ndarray, index: int) -> float:
    """Return a latent score threshold that separates the bins before `index` from the rest."""
    if not len(bins):
        return 0.0
    edges = np.concatenate(
        [[bins[0] - 2 * _STEPS_PER_UNIT], bins, [bins[-1] + 2 * _STEPS_PER_UNIT]]
    )
    return float(edges[index] + edges[index + 1]) / 2 / _STEPS_PER_UNIT
