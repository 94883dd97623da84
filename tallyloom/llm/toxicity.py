"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

The lexicon holds words and stems, in any language, that are far more frequent in toxic texts than in clean ones,
with a weight for each term at each edit distance. A logistic regression turns a text's matches into a score.

    scored = score(docs, fit(docs, labels))
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.automaton import STEM_MARK
from tallyloom.llm.evidence import WORD, Lexicon, extract_features, tokenize
from tallyloom.llm.logistic import fit_logistic, probability, weighted_sum
from tallyloom.llm.rows import clean_binary_labels, bounded_sample, apply_text_udf
from tallyloom.scratch import materialize

# Common English insults that seed the lexicon, each with a pseudocount of SEED_COUNT toxic texts.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "dickhead",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "scumbag",
    "stupid",
)
SEED_COUNT = 100
# Benign English words at edit distance 1 from a seed term.
SEED_ALLOWLIST = (
    "baron",
    "batch",
    "birch",
    "boron",
    "botch",
    "bustard",
    "butch",
    "closer",
    "ditch",
    "hitch",
    "idiom",
    "itch",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "pitch",
    "poser",
    "witch",
)

# Prior model weights. Without labelled evidence, two insults, or one aimed at the reader, count as toxic.
PRIOR = (-5.0, 0.8, 0.8, 0.4, 0.5, -0.5, 0.0, 0.0)

STEM_LENGTHS = (4, 9)
# Bounds on a term's weight, which is the log ratio of its frequency in toxic and clean texts.
MIN_WEIGHT, MAX_WEIGHT = math.log(6), 6.0
# Minimum log-likelihood ratio for a term's association with toxic texts to be significant.
MIN_SURPRISE = 7.0
# Number of distinct pairs of stronger terms that a term must co-occur with to be selected independently.
MIN_COOCCURRING_PAIRS = 10
# Expected fraction of a term's occurrences with one more typo, and the fraction of its weight that they retain.
TYPO_RATE, TYPO_WEIGHT = 0.1, 0.85

# Maps each term to its (toxic, clean) document frequencies.
_Counts = dict[str, tuple[int, int]]


class ToxicityModel(NamedTuple):
    """A lexicon and the logistic regression weights for the features extracted with it."""

    lexicon: Lexicon
    weights: Sequence[float]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed_terms: Iterable[str] = SEED_TERMS,
    max_labels: int = 40_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on a sample of at most `max_labels` documents. `labels` is (doc_id, label), where 1 is toxic.

    Duplicate texts count once and null texts are ignored. The lexicon and its allowlist each have at most
    `max_terms` learned entries. Without usable labels, the model falls back to the seed terms and the prior.
    """
    sampled_labels = F.broadcast(
        bounded_sample(clean_binary_labels(labels), max_labels)
    )
    labelled = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    ).join(sampled_labels, "doc_id")
    sample = materialize(
        labelled.filter("text IS NOT NULL")
        .select(F.col("text").cast("string"), "label")
        .distinct()
    )
    lexicon = learn_lexicon(sample, seed_terms, max_terms)
    featurized = sample.select(
        F.xxhash64("text").alias("key"),
        "label",
        _features_column(lexicon, "text").alias("evidence"),
    )
    table = bounded_sample(featurized, max_labels).toArrow()
    features = (
        table["evidence"].combine_chunks().flatten().to_numpy().reshape(-1, len(PRIOR))
    )
    return ToxicityModel(
        lexicon, fit_logistic(features, table["label"].to_numpy(), prior=PRIOR)
    )


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that the text as a whole is toxic. No shuffle is required.

    Null and empty texts score the same as any text without matches. Identical texts get identical scores, and
    duplicate rows are preserved.
    """
    featurized = docs.withColumn("score", _features_column(model.lexicon, text_col))
    return featurized.withColumn(
        "score", probability(weighted_sum(F.col("score"), model.weights))
    )


def learn_lexicon(
    sample: DataFrame, seed_terms: Iterable[str], max_terms: int
) -> Lexicon:
    """Build a lexicon from the seed terms and the words and stems that predict toxicity in (text, label) rows."""
    words = F.explode(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(f"(?U){WORD}"), 0))
    )
    agg_exprs = [
        F.sum("label").alias("toxic"),
        F.sum(1 - F.col("label")).alias("clean"),
    ]
    vocabulary = materialize(
        sample.select(words.alias("term"), "label").groupBy("term").agg(*agg_exprs)
    )
    toxic, clean = vocabulary.agg(F.sum("toxic"), F.sum("clean")).first()
    odds = ((clean or 0) + 900) / ((toxic or 0) + 100)

    counts = _select_predictive_terms(
        sample, _rank_toxic_terms(vocabulary, odds, max_terms)
    )
    for term in seed_terms:
        toxic, clean = counts.get(term, (0, 0))
        counts[term] = toxic + SEED_COUNT, clean
    return _build_fuzzy_lexicon(counts, vocabulary, odds, max_terms)


def _rank_toxic_terms(vocabulary: DataFrame, odds: float, max_terms: int) -> _Counts:
    """Return (toxic, clean) counts for the words and stems associated with toxic texts, most significant first.

    A stem qualifies only if no single word accounts for more than half of its toxic occurrences.
    """
    min_length, max_length = STEM_LENGTHS
    lengths = F.explode(
        F.sequence(F.lit(min_length), F.least(F.length("term"), F.lit(max_length)))
    )
    exploded = vocabulary.filter(F.length("term") >= min_length).withColumn(
        "length", lengths
    )
    stems = exploded.groupBy(
        F.concat(F.left("term", "length"), F.lit(STEM_MARK)).alias("term")
    ).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.max("toxic").alias("commonest"),
    )
    terms = vocabulary.unionByName(
        stems.filter("2 * commonest <= toxic").drop("commonest")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    expected = (toxic + clean) / (1 + odds)
    llr = toxic * F.log(toxic / expected) + F.coalesce(
        clean * F.log(clean / (expected * odds)), F.lit(0)
    )
    significant = terms.filter(
        (F.log(toxic * odds / (clean + 1)) >= MIN_WEIGHT) & (llr >= MIN_SURPRISE)
    )
    return {
        term: counts
        for term, *counts in significant.orderBy(llr.desc(), F.desc("term")).take(
            max_terms
        )
    }


def _select_predictive_terms(sample: DataFrame, ranked: _Counts) -> _Counts:
    """Select terms that match one of a toxic text's two top-ranked words, or co-occur with many such pairs.

    This drops terms that only co-occur with abuse incidentally, such as the rare words in a heavily duplicated
    toxic text.
    """
    candidates = Lexicon(dict.fromkeys(ranked, [1.0]))

    def get_term_votes(text: bytes) -> list[tuple[int, bool, list[str]]]:
        hits = candidates.hits(tokenize(text))
        top_words = sorted(hits, key=lambda word: (hits[word], word))[:2]
        return [
            (term_id, word in top_words, top_words)
            for word, matches in hits.items()
            for term_id, _ in matches
        ]

    votes_expr = apply_text_udf(
        get_term_votes,
        "text",
        "array<struct<term int, leads boolean, leaders array<string>>>",
    )
    votes = (
        sample.filter("label = 1")
        .select(votes_expr.alias("votes"))
        .select(F.inline("votes"))
    )
    is_predictive = (
        F.bool_or("leads") | (F.count_distinct("leaders") >= MIN_COOCCURRING_PAIRS)
    ).alias("telling")
    selected_ids = sorted(
        row.term
        for row in votes.groupBy("term").agg(is_predictive).filter("telling").collect()
    )
    return {
        candidates.terms[term_id]: ranked[candidates.terms[term_id]]
        for term_id in selected_ids
    }


def _build_fuzzy_lexicon(
    counts: _Counts, vocabulary: DataFrame, odds: float, max_terms: int
) -> Lexicon:
    """Build a lexicon that weights each term at every edit distance still associated with toxic texts.

    Words of five or more letters allow up to one edit, and words of nine or more up to two. Fuzzy matches that
    occur in several clean texts are allowlisted. Those that occur in only one estimate the false positive rate
    of unlisted fuzzy matches, and lower the weight for their edit distance.
    """
    max_edits = {
        term: 0 if term.endswith(STEM_MARK) else min(2, (len(term) - 1) // 4)
        for term in counts
    }
    candidates = Lexicon(
        {term: [1.0] * (limit + 1) for term, limit in max_edits.items()}
    )

    def find_fuzzy_matches(word: bytes) -> Sequence[tuple[int, int]]:
        matches = candidates.automaton.match(word.decode(errors="replace"))
        return matches if all(edits for _, edits in matches) else ()

    matched = vocabulary.withColumn(
        "near",
        apply_text_udf(
            find_fuzzy_matches, "term", "array<struct<number int, edits int>>"
        ),
    )
    variants = materialize(matched.filter("size(near) > 0"))
    benign = variants.filter(
        (F.col("clean") > 1)
        & (F.col("toxic") * odds < math.exp(MIN_WEIGHT) * (F.col("clean") + 1))
    )
    allowlist = [
        row.term
        for row in benign.orderBy(F.desc("clean"), "term")
        .select("term")
        .take(max_terms)
    ]
    rare_variants = (
        variants.filter("clean <= 1")
        .select(F.inline("near"), "toxic", "clean")
        .groupBy("number", "edits")
    )
    variant_counts = {
        (term_id, edits): totals
        for term_id, edits, *totals in rare_variants.sum("toxic", "clean").collect()
    }

    weights = {}
    for term_id, (term, (toxic, clean)) in enumerate(counts.items()):
        weights[term] = [
            min(MAX_WEIGHT, max(MIN_WEIGHT, math.log(toxic * odds / (clean + 1))))
        ]
        for edits in range(1, max_edits[term] + 1):
            variant_toxic, variant_clean = variant_counts.get((term_id, edits), (0, 0))
            rate = TYPO_RATE**edits
            weight = math.log(
                (variant_toxic + toxic * rate)
                * odds
                / (variant_clean + (clean + 1) * rate)
            )
            if weight < MIN_WEIGHT:
                break
            weights[term].append(min(weight, TYPO_WEIGHT * weights[term][-1]))
    return Lexicon(
        weights, frozenset([*allowlist, *SEED_ALLOWLIST]).difference(weights)
    )


def _features_column(lexicon: Lexicon, text_col: str) -> Column:
    return apply_text_udf(
        lambda text: extract_features(lexicon, text), text_col, "array<double>"
    )
