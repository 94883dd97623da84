"""Detect PII with fixed rules and a gradient-boosted candidate classifier, using only SQL functions.

Strict rules match well-formed addresses and numbers, and their matches are always accepted. Looser candidate
rules generate additional spans, which may overlap. Boosted trees score each candidate on its format and context,
the score is calibrated to a probability, and a threshold per PII kind selects the spans to add.

    detected = find_personal_data(docs, fit(generate_training_examples(spark)))
    redacted = detected.withColumn("text", redact())
"""

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.boosting import LEVELS, Tree, fit_trees, predict, trees_to_sql
from tallyloom.llm.logistic import fit_logistic, sigmoid
from tallyloom.llm.rows import bounded_sample
from tallyloom.llm.spans import (
    Rule,
    contains_any,
    matches,
    bind_text,
    rule_spans,
    span,
    drop_covered_spans,
)
from tallyloom.llm.sql_text import let, literal

# Context keywords that indicate each kind of PII, followed by keywords that indicate a non-PII value.
CUES = {
    "email": "e-?mail|mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|server|address|logged",
    "card": "card|visa|mastercard|amex|credit|debit|paid",
    "phone": "call|phone|telephone|telefon|tel|mobile|cell|fax|dial",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer",
}
NON_PII_CUES = "order|invoice|version|release|build|isbn|serial|tracking|total|price|part|sku|ref|ticket"
KINDS = list(CUES)

_DIGITS = "regexp_replace(m.value, '[^0-9]+', '')"
_LUHN = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, i) -> int(digit) * (1 + i % 2)), "
    "0, (total, x) -> total + x - if(x > 9, 9, 0)) % 10 = 0"
)
_VALID_OCTETS = "forall(split(m.value, '[^0-9]+'), part -> coalesce(try_cast(part AS int) <= 255, false))"
_MOD_97 = (
    "aggregate(split(replace(substr(m.value, 5), ' ') || left(m.value, 4), ''), 0, "
    "(rest, x) -> (rest * if(x > '9', 100, 10) + int(conv(x, 36, 10))) % 97) = 1"
)
_HAS_KNOWN_TLD = "m.value RLIKE '(?i)[^a-z](com|org|net|edu|gov|info|io|uk|de|fr|es|it|nl|eu|us|ca|au)$'"
_EMAIL_LOCAL_CHAR = f"[{string.ascii_letters}{string.digits}._%+-]"

# Lookbehinds and possessive quantifiers don't change the matches, but keep very long inputs linear-time and stack-safe.
RULES = [
    Rule(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        contains_any("@"),
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "has_digit",
        _VALID_OCTETS,
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        "has_digit",
        f"if(length({_DIGITS}) <= 19, {_LUHN}, false)",
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        contains_any("+"),
        f"length({_DIGITS}) BETWEEN 9 AND 15",
    ),
]

# A candidate rule's validation check does not filter matches; it is only used as a model feature.
CANDIDATE_RULES = [
    Rule(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?i: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]++"
        r"(?:(?i:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++",
        contains_any("@", "[", "(", " at ", " At ", " aT ", " AT "),
        _HAS_KNOWN_TLD,
    ),
    Rule(
        "ip",
        r"\d(?<!\d\d)\d{0,2}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)",
        "has_digit",
        _VALID_OCTETS,
    ),
    Rule(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        contains_any(":"),
        "m.value RLIKE '(?i)^[23f][0-9a-f]{3}:' AND (contains(m.value, '::') OR size(split(m.value, ':')) = 8)",
    ),
    Rule(
        "card",
        r"\d(?<!\d\d)(?:\d{11,18}|\d{3}([ .-])(?:(?:\d{4}\1){2}|\d{6}\1\d)\d{4})(?!\d)",
        "has_digit",
        _LUHN,
    ),
    Rule(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\d)",
        "has_digit",
    ),
    Rule(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ ./-]\d{2,8}){1,4}(?!\d)",
        "has_digit",
        f"length({_DIGITS}) BETWEEN 7 AND 15",
    ),
    Rule(
        "ssn",
        r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)",
        "has_digit",
        "m.value NOT RLIKE '^(000|666)|0000$'",
    ),
    Rule(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        "has_digit",
        _MOD_97,
    ),
]

_FEATURES = [
    "length(m.value)",
    f"length({_DIGITS})",
    f"size(array_distinct(split({_DIGITS}, '')))",
    f"coalesce(try_cast(left({_DIGITS}, 1) AS int), 0)",
    "length(regexp_extract(m.value, '[0-9]+', 0))",
    "length(regexp_extract(reverse(m.value), '[0-9]+', 0))",
    *(
        f"length(m.value) - length(translate(m.value, '{chars}', ''))"
        for chars in (" ", ".", "-", "@([+")
    ),
    "int(m.before RLIKE '([0-9][.:/-]|[A-Za-z_#$])$')",
    "int(m.after RLIKE '^([.:/-][0-9]|[A-Za-z_])')",
    f"int(m.before RLIKE {literal(rf'(?i)\b({NON_PII_CUES})\b.{{0,12}}$')})",
]


class PersonalDataModel(NamedTuple):
    """Boosted trees with Platt scaling parameters for their log-odds and a probability threshold per PII kind."""

    trees: Sequence[Tree]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def fit(
    examples: DataFrame, false_negative_cost: float = 2.0, max_candidates: int = 50_000
) -> PersonalDataModel:
    """Train on up to `max_candidates` candidates from (text, marked), where `marked` lists the true (start, stop, kind).

    The trees are trained on two thirds of the texts. The rest are held out to calibrate the scores and choose the
    lowest-cost threshold per kind, with each false negative counting as `false_negative_cost` false positives.
    Without training examples, the model selects no candidates.
    """
    candidates = examples.select(
        "marked",
        F.xxhash64("text").alias("text_key"),
        F.inline(_scan("text", _candidates_sql())),
    )
    label = F.expr(
        "coalesce(exists(marked, m -> m.start = start AND m.stop = stop AND m.kind = kind), false)"
    )
    labelled = candidates.select("text_key", "kind", "features", label.alias("label"))
    rows = bounded_sample(labelled, max_candidates).collect()
    if not rows:
        return PersonalDataModel([0.0], 1.0, 0.0, dict.fromkeys(KINDS, 1.0))
    keys, kinds, features, labels = map(np.array, zip(*rows, strict=True))
    is_holdout = keys % 3 == 0
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    kinds, labels, margins = (
        kinds[is_holdout],
        labels[is_holdout],
        predict(trees, features[is_holdout]),
    )
    slope, intercept = fit_logistic(
        np.column_stack([margins, np.ones(len(margins))]), labels, prior=[1, 0]
    )
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], false_negative_cost
        )
        for kind in KINDS
    }
    return PersonalDataModel(trees, slope, intercept, thresholds)


def find_personal_data(
    docs: DataFrame, model: PersonalDataModel, text_col: str = "text"
) -> DataFrame:
    """Add a `spans` column, sorted by start: all strict rule matches, plus selected candidates no other span covers.

    Each row is scored independently on its full text, so duplicate rows get the same result and no shuffle is
    needed. A null or empty text has no spans.
    """
    margin = (
        f"{model.slope!r}D * {trees_to_sql(model.trees, 'f')} + {model.intercept!r}D"
    )
    probability = let("f", "c.features", f"1 / (1 + exp(-({margin})))")
    thresholds = ", ".join(
        f"'{kind}', {threshold!r}D" for kind, threshold in model.thresholds.items()
    )
    scored = (
        f"transform(found.candidates, c -> {span('c', 'c.kind', False, probability)})"
    )
    selected = f"concat(found.certain, filter({scored}, s -> s.score >= map({thresholds})[s.kind]))"
    detections = _scan(
        text_col,
        f"struct({rule_spans(RULES)} AS certain, {_candidates_sql()} AS candidates)",
    )
    with_spans = docs.withColumn("spans", detections).withColumn(
        "spans", F.expr(let("found", "spans", selected))
    )
    return with_spans.withColumn("spans", F.expr(drop_covered_spans("spans")))


def _scan(text_col: str, body: str) -> Column:
    return bind_text(text_col, let("has_digit", "text RLIKE '[0-9]'", body))


def _candidates_sql() -> str:
    """Build SQL for the (start, stop, kind, features) of every candidate rule match."""
    candidate_arrays = []
    for rule in CANDIDATE_RULES:
        cue_pattern = literal(rf"(?i)\b({CUES[rule.kind]})\b")
        rule_features = [
            f"int({rule.check})",
            f"int(m.before RLIKE {cue_pattern})",
            *(f"{int(rule.kind == k)}" for k in KINDS),
        ]
        candidate = f"struct(m AS match, '{rule.kind}' AS kind, array({', '.join(rule_features)}) AS features)"
        candidate_arrays.append(f"transform({matches(rule)}, m -> {candidate})")
    shared_features = let(
        "m",
        "p.match",
        f"transform(array({', '.join(_FEATURES)}), x -> least(x, {LEVELS - 1}))",
    )
    span_fields = "p.match.start AS start, p.match.stop AS stop, p.kind AS kind"
    return f"transform(concat({', '.join(candidate_arrays)}), p -> struct({span_fields}, p.features || {shared_features} AS features))"


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Grid-search in steps of 0.01 for the threshold with the lowest misclassification cost, taking the middle one on ties."""
    grid = np.arange(5, 100) / 100
    predictions = probabilities >= grid[:, None]
    costs = (predictions & ~labels).sum(1) + false_negative_cost * (
        ~predictions & labels
    ).sum(1)
    best_thresholds = grid[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])
