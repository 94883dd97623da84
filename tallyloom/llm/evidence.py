"""Feature extraction for abuse detection: lexicon matches in a text, weighted by their surrounding context."""

import math
import re
from collections.abc import Mapping, Sequence
from functools import cached_property

from tallyloom.llm.automaton import LexiconAutomaton

# Words may contain symbols commonly used to obfuscate letters.
WORD = r"\w++(?:[@$*!]\w++)*+"
WINDOW_CHARS = 80

# Patterns for the text preceding a match, each with the multiplier it applies to the match's weight.
CONTEXTS = {
    "addressed": (r"\b(you|your|yourself|dich|dein|toi|eres)\b[^.!?\n]{0,24}\Z", 1.5),
    "reported": (
        r"\b(said|says|wrote|called|calling|quoted?|word|words|term|insult|slur)\b[^.!?\n]{0,30}\Z",
        0.4,
    ),
    "negated": (r"(\bnot|\bnever|n't) (\w+ ){0,2}\Z", 0.5),
}
QUOTED_FACTOR = 0.2

_WORD = re.compile(WORD)
_CONTEXTS = [(re.compile(pattern), factor) for pattern, factor in CONTEXTS.values()]
_OPENING_QUOTE = re.compile(
    r"""(?:(?<![^\s(\[:])["'](?!\s)|[“„«‘])(?:[^"'”»’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSING_QUOTE = re.compile(r"""[^\n]*?(?:["'’](?!\w)|[”“»])""")
_QUOTED_LINE = re.compile(r"\n *>[^\n]*\Z")


def tokenize(text: bytes) -> list[str]:
    """Split text into lowercase words."""
    return _WORD.findall(_normalize_text(text))


class Lexicon:
    """Terms with a weight per edit distance (0, 1, ...). Words in the `harmless` allowlist never match."""

    def __init__(
        self,
        weights: Mapping[str, Sequence[float]],
        harmless: frozenset[str] = frozenset(),
    ) -> None:
        self.terms = list(weights)
        self.weights = list(weights.values())
        self.harmless = harmless

    @cached_property
    def automaton(self) -> LexiconAutomaton:
        """The fuzzy-matching automaton, built lazily in the process that uses it."""
        return LexiconAutomaton(
            zip(self.terms, (len(weights) - 1 for weights in self.weights), strict=True)
        )

    def hits(self, words: Sequence[str]) -> dict[str, tuple[tuple[int, int], ...]]:
        """Map each distinct matching word to its (term index, edit distance) pairs."""
        match = self.automaton.match
        return {
            word: matches
            for word in set(words)
            if (matches := match(word)) and word not in self.harmless
        }

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "automaton"
        }


def extract_features(lexicon: Lexicon, text: bytes) -> list[float]:
    """Return the feature vector for a text.

    The features are a bias term; the weights of the top three distinct words; the log match count; the log-scaled
    length, since long texts have more chance matches; and the net increase and decrease in weight due to context.
    """
    words = tokenize(text)
    hits = lexicon.hits(words)
    if not hits:
        return [1.0] + [0.0] * 7
    base_weights = {
        word: max(lexicon.weights[term][edits] for term, edits in matches)
        for word, matches in hits.items()
    }
    normalized = _normalize_text(text)
    adjusted_weights = dict.fromkeys(base_weights, 0.0)
    n_hits = 0
    for word in _WORD.finditer(normalized):
        if word[0] in base_weights:
            adjusted_weights[word[0]] = max(
                adjusted_weights[word[0]],
                base_weights[word[0]] * context_factor(normalized, *word.span()),
            )
            n_hits += 1
    top_weights = sorted([*adjusted_weights.values(), 0.0, 0.0], reverse=True)[:3]
    log_ratio = math.log(
        math.fsum(adjusted_weights.values()) / math.fsum(base_weights.values())
    )
    return [
        1.0,
        *top_weights,
        math.log(n_hits),
        math.log1p(len(words) / 100),
        max(log_ratio, 0),
        min(log_ratio, 0),
    ]


def context_factor(text: str, start: int, stop: int) -> float:
    """Return a word's weight multiplier: above 1 if it targets the reader, below 1 if quoted, reported or negated."""
    before = text[max(0, start - WINDOW_CHARS) : start]
    after = text[stop : stop + WINDOW_CHARS]
    factor = math.prod(
        factor for pattern, factor in _CONTEXTS if pattern.search(before)
    )
    quoted = _QUOTED_LINE.search(before) or (
        _OPENING_QUOTE.search(before) and _CLOSING_QUOTE.match(after)
    )
    return min(factor, 1) * QUOTED_FACTOR if quoted else factor


def _normalize_text(text: bytes) -> str:
    """Decode and lowercase the text, prepending a newline so patterns treat the first line like any other."""
    return "\n" + text.decode(errors="replace").lower()
