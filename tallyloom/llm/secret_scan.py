"""Secret detection with regex rules and statistical randomness tests, using only SQL functions.

Rules match assignments to credential keywords, access key ids and long hex strings; their matches are always
kept. In addition, every long token that is not a plain word or number is tested for randomness in its inferred
encoding. Generated keys have uniform p-values, while those of names and paths concentrate near zero, increasingly
so with length. The p-values of the corpus's distinct tokens are therefore used to set a threshold per encoding
and length that controls the false discovery rate (FDR).

    clean = find_secrets(docs).withColumn("text", redact())
"""

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.randomness import randomness_tests_sql, combine, infer_encoding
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

MIN_TOKEN_LENGTH = 20

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGNED_VALUE = f"regexp_extract(m.value, {literal(_ASSIGNMENT)})"
RULES = [
    Rule(
        "assign", _ASSIGNMENT, contains_any(":", "="), f"length({_ASSIGNED_VALUE}) >= 6"
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}+", contains_any("AKIA")),
    Rule("hex", "[0123456789abcdef]{24,}+"),
]
KINDS = [*(rule.kind for rule in RULES), "random"]


def _build_token_rule(separators: str) -> Rule:
    """Build a rule matching long maximal runs of letters, digits and `separators`, except plain words and numbers."""
    char_class = f"[{string.ascii_letters}{string.digits}{separators}]"
    word_or_number = f"(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{char_class})"
    return Rule(
        "random",
        f"(?<!{char_class})(?={char_class}{{{MIN_TOKEN_LENGTH}}})(?!{word_or_number}){char_class}++={{0,2}}",
    )


_TOKEN_RULE = _build_token_rule("+/_-")
_SUBTOKEN_RULES = [_build_token_rule(separators) for separators in ("", "+/", "_-")]
_WORD = "(?<![A-Za-z0-9])[a-z]{3,}+(?![A-Za-z0-9])"
_LEADING_WORDS = f"^(?:[+/_-]?{_WORD}[+/_-])*+"

# Candidate p-value thresholds. All tokens above the highest are assumed to be random.
_P_VALUE_THRESHOLDS = [0.25 / 2**exponent for exponent in range(16)]


def scan_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a `spans` column of candidates: the rule matches, and the tokens with their hash, stratum and p-value."""
    stratum = "concat(encoding.name, '/', int(2 * log2(length(token))))"
    p_value = combine(randomness_tests_sql("token", "encoding.alphabet"))
    token_fields = "m.start AS start, m.stop AS stop, xxhash64(token) AS token_hash"
    token_struct = f"struct({token_fields}, {stratum} AS stratum, {p_value} AS p_value)"
    scored_token = let(
        "token",
        "replace(m.value, '=')",
        let("encoding", infer_encoding("token"), token_struct),
    )
    scored_tokens = f"transform(flatten(transform(found.tokens, run -> {_run_tokens_sql()})), m -> {scored_token})"
    raw_matches = bind_text(
        text_col,
        f"struct({rule_spans(RULES)} AS certain, {matches(_TOKEN_RULE)} AS tokens)",
    )
    candidates = let(
        "found", "spans", f"struct(found.certain AS certain, {scored_tokens} AS tokens)"
    )
    return docs.withColumn("spans", raw_matches).withColumn("spans", F.expr(candidates))


def compute_fdr_thresholds(
    candidates: DataFrame, target_fdr: float = 0.05
) -> dict[str, float]:
    """Return the lowest p-value threshold per (encoding, length) stratum with an estimated FDR within `target_fdr`.

    The count above the highest threshold, plus a margin of two standard errors, estimates the number of random
    tokens, and hence how many to expect above any lower threshold. Any excess counts as false discoveries.
    Lengths are bucketed by floor(2 * log2(length)), so there are fewer than 500 strata.

    Tokens are deduplicated first: duplicates share a p-value and would look like a cluster of non-random names.
    """
    tokens = (
        candidates.select(F.inline("spans.tokens")).drop("start", "stop").distinct()
    )
    counts_above = F.array(
        *(
            F.count_if(F.col("p_value") >= threshold)
            for threshold in _P_VALUE_THRESHOLDS
        )
    )
    thresholds = {}
    for stratum, counts in tokens.groupBy("stratum").agg(counts_above).collect():
        n_random = (counts[0] + 2 * (counts[0] + 1) ** 0.5) / (
            1 - _P_VALUE_THRESHOLDS[0]
        )
        threshold_counts = zip(_P_VALUE_THRESHOLDS, counts, strict=True)
        thresholds[stratum] = min(
            threshold
            for threshold, count in threshold_counts
            if n_random * (1 - threshold) >= (1 - target_fdr) * count
        )
    return thresholds


def select(
    candidates: DataFrame, thresholds: Mapping[str, float], significance: float = 0.02
) -> DataFrame:
    """Reduce `spans` to the rule matches plus the tokens that meet their threshold and that no rule covers.

    Spans are sorted by start. Even if a stratum has too few tokens to raise its threshold, the shortest tokens
    are rejected as non-random at the `significance` level. The tests have more power on longer tokens, so the
    level decreases with the cube of the length.
    """
    map_entries = "".join(
        f", '{stratum}', {threshold!r}D" for stratum, threshold in thresholds.items()
    )
    alpha = f"{significance!r}D * pow({MIN_TOKEN_LENGTH} / (t.stop - t.start), 3)"
    random_tokens = f"filter(found.tokens, t -> t.p_value >= greatest({alpha}, map('', 0D{map_entries})[t.stratum]))"
    token_spans = f"transform({random_tokens}, t -> {span('t', literal(_TOKEN_RULE.kind), False, 't.p_value')})"
    detections = candidates.withColumn(
        "spans", F.expr(let("found", "spans", f"concat(found.certain, {token_spans})"))
    )
    return detections.withColumn("spans", F.expr(drop_covered_spans("spans")))


def find_secrets(
    docs: DataFrame, text_col: str = "text", target_fdr: float = 0.05
) -> DataFrame:
    """Add a `spans` column of detected secrets.

    The texts are read twice, to compute the thresholds and to apply them, and are never shuffled. Null or empty
    text has no spans. Duplicate rows are preserved, get the same spans and do not affect the thresholds.
    An assignment's span runs from the name to the end of the value.
    """
    candidates = scan_candidates(docs, text_col)
    return select(candidates, compute_fdr_thresholds(candidates, target_fdr))


def _run_tokens_sql() -> str:
    """Return SQL for the (start, stop, value) of the match `run`, or of its long subtokens if it is not a single key.

    A match is not a single key if it mixes + or / with _ or -, which no alphabet does, or has far more lowercase
    words than expected by chance. Either separator pair may be part of a key, so the match is split three ways:
    on each pair and on both. Leading and trailing words of a subtoken are treated as a surrounding path or name
    and trimmed, since they would make it look less random. If the trimmed value still contains separators, the
    words may be part of the key, so the untrimmed subtoken is tested too. A match that fits an alphabet and has
    no long subtoken is left unsplit.
    """
    prefix_len, suffix_len = (
        f"length(regexp_extract({value}, '{_LEADING_WORDS}', 0))"
        for value in ("m.value", "reverse(m.value)")
    )
    trimmed_value = (
        "substr(m.value, words.head + 1, length(m.value) - words.head - words.tail)"
    )
    offsets = "run.start + m.start + words.head AS start, run.start + m.stop - words.tail AS stop"
    trimmed = let(
        "words",
        f"struct({prefix_len} AS head, {suffix_len} AS tail)",
        f"struct({offsets}, {trimmed_value} AS value)",
    )
    untrimmed = "struct(run.start + m.start AS start, run.start + m.stop AS stop, m.value AS value)"
    variants = let(
        "p",
        trimmed,
        f"if(p.value != m.value AND p.value RLIKE '[+/_-]', array(p, {untrimmed}), array(p))",
    )
    splits = let(
        "text", "run.value", f"concat({', '.join(map(matches, _SUBTOKEN_RULES))})"
    )
    subtokens = f"filter(flatten(transform({splits}, m -> {variants})), p -> p.value RLIKE {literal(_TOKEN_RULE.pattern)})"
    full_match = (
        "array(struct(run.start AS start, run.stop AS stop, run.value AS value))"
    )
    has_mixed_separators = "(run.value RLIKE '[+/]' AND run.value RLIKE '[_-]')"
    has_many_words = (
        f"regexp_count(run.value, '{_WORD}') >= 2 + length(run.value) div 100"
    )
    tokens = f"if({has_mixed_separators} OR size(parts) > 0, parts, {full_match})"
    return let(
        "parts",
        f"if({has_mixed_separators} OR {has_many_words}, {subtokens}, array())",
        tokens,
    )
