"""Find, merge and redact text spans using only SQL functions, row by row and without a shuffle.

A span has a `start` and an exclusive `stop` (zero-based code point offsets), a `kind`, a `by_rule` flag that
indicates whether a fixed rule or a model detected it, and a `score`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.columns import quoted
from tallyloom.llm.sql_text import let, literal, prefix_scan

CONTEXT_CHARS = 40


class Rule(NamedTuple):
    """A regex rule that detects one kind of span.

    `hint` is a cheap SQL prefilter on `text` that must hold for the pattern to match. `check` is a SQL predicate
    that validates the match `m.value`.
    """

    kind: str
    pattern: str
    hint: str = "true"
    check: str = "true"


def contains_any(*substrings: str) -> str:
    """Build a SQL prefilter that checks whether `text` contains any of the substrings."""
    return (
        "("
        + " OR ".join(
            f"contains(text, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def bind_text(text_col: str, body: str) -> Column:
    """Bind `text` to the column in `body`. Null is read as empty, and NUL (the match delimiter) as U+0001."""
    return F.expr(
        let(
            "text",
            f"replace(coalesce(string({quoted(text_col)}), ''), chr(0), chr(1))",
            body,
        )
    )


def matches(rule: Rule) -> str:
    """Build SQL for the leftmost non-overlapping matches in `text`, as (start, stop, value, before, after).

    A single regex pass splits the text into gaps and matches, whose cumulative lengths give the offsets. The
    context on either side ends at the adjacent match. `rule.check` is not applied.
    """
    delimited = (
        f"regexp_replace(text, {literal(rule.pattern)}, concat(chr(0), '$0', chr(0)))"
    )
    match = (
        "struct(offsets[i] AS start, offsets[i + 1] AS stop, pieces[i] AS value, "
        f"right(pieces[i - 1], {CONTEXT_CHARS}) AS before, left(pieces[i + 1], {CONTEXT_CHARS}) AS after)"
    )
    offsets = prefix_scan("transform(pieces, piece -> length(piece))", "so_far + item")
    match_array = let(
        "offsets", offsets, f"transform(sequence(1, size(pieces) - 2, 2), i -> {match})"
    )
    pieces = f"if({rule.hint}, split({delimited}, chr(0)), array())"
    return let("pieces", pieces, f"if(size(pieces) > 1, {match_array}, array())")


def rule_spans(rules: Sequence[Rule]) -> str:
    """Build SQL for the spans of all matches that pass their rule's check. Rejected matches are not retried."""
    span_arrays = (
        f"transform(filter({matches(rule)}, m -> {rule.check}), m -> {span('m', literal(rule.kind), True, '1D')})"
        for rule in rules
    )
    return f"concat({', '.join(span_arrays)})"


def span(source: str, kind: str, by_rule: bool, score: str) -> str:
    """Build SQL for a span struct with the offsets of `source`."""
    offsets = f"{source}.start AS start, {source}.stop AS stop"
    return f"struct({offsets}, {kind} AS kind, {by_rule} AS by_rule, {score} AS score)"


def drop_covered_spans(spans: str) -> str:
    """Build SQL that sorts `spans` by start and drops model spans contained in another span. Rule spans are kept."""
    keyed = f"transform({spans}, s -> struct(s.start, -s.stop, NOT s.by_rule, -s.score, s AS span))"
    filtered = let(
        "reach",
        _running_max_stop("ordered"),
        "filter(ordered, (s, i) -> s.by_rule OR s.stop > reach[i])",
    )
    return let("ordered", f"sort_array({keyed}).span", filtered)


def merge_ranges(ranges: str) -> str:
    """Build SQL that merges overlapping or adjacent (start, stop) `ranges`, which must be sorted by start."""
    group_starts = "filter(transform(parts, (p, i) -> if(i = 0 OR p.start > reach[i], i, -1)), i -> i >= 0)"
    merged_range = "struct(parts[i].start AS start, reach[coalesce(get(openers, n + 1), size(parts))] AS stop)"
    merged = let(
        "openers", group_starts, f"transform(openers, (i, n) -> {merged_range})"
    )
    return let("parts", ranges, let("reach", _running_max_stop("parts"), merged))


def redact(
    text_col: str = "text", spans_col: str = "spans", mask: str = "[REDACTED]"
) -> Column:
    """Replace each merged range of spans with `mask`. Spans must be sorted by start. Null text stays null."""
    text, spans = quoted(text_col), quoted(spans_col)
    gap_bounds = "concat(array(0), doc.hidden.stop), concat(doc.hidden.start, array(size(doc.chars)))"
    unmasked = f"zip_with({gap_bounds}, (low, high) -> array_join(slice(doc.chars, low + 1, high - low), ''))"
    doc = f"struct(split({text}, '') AS chars, {merge_ranges(spans)} AS hidden)"
    return F.expr(
        f"if(size({spans}) > 0, {let('doc', doc, f'array_join({unmasked}, {literal(mask)})')}, {text})"
    )


def _running_max_stop(ranges: str) -> str:
    """Build SQL for the maximum stop among the first 0, 1, ..., n ranges."""
    return prefix_scan(f"{ranges}.stop", "greatest(so_far, item)")
