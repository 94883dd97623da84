"""Fuzzy matching of words within an edit distance, using a Levenshtein automaton over a lexicon trie."""

from collections.abc import Iterable
from dataclasses import dataclass, field

# A term ending in this marker is a stem: it matches any suffix at no edit cost.
STEM_MARK = "-"

# The automaton clears its state cache when it reaches this size.
MAX_STATES = 50_000


@dataclass(eq=False, slots=True)
class _TrieNode:
    """A trie node. `budget` is its subtree's largest edit limit; `term` is the (index, max edits) ending here."""

    children: dict[str, "_TrieNode"] = field(default_factory=dict)
    ending: "_TrieNode | None" = None
    budget: int = 0
    term: tuple[int, int] | None = None


@dataclass(eq=False, slots=True)
class _State:
    """A DFA state: the trie nodes reachable from the input so far, each with its minimum edit distance."""

    edits: dict[_TrieNode, int]
    matches: tuple[tuple[int, int], ...]
    moves: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """A lazily built DFA for the product of a lexicon trie and the Levenshtein automaton.

    Transitions are cached, after which matching costs one lookup per character regardless of lexicon size.
    Most words are rejected within their first few characters.
    """

    def __init__(self, terms: Iterable[tuple[str, int]]) -> None:
        """Build the trie from `terms`, given as (text, maximum edit distance) pairs."""
        self._root = _TrieNode()
        for term_index, (text, max_edits) in enumerate(terms):
            path = [self._root]
            for char in text.removesuffix(STEM_MARK):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            if text.endswith(STEM_MARK):
                suffix_node = path[-1].ending = _TrieNode()
                suffix_node.ending = suffix_node
                path.append(suffix_node)
            path[-1].term = term_index, max_edits
            for node in path:
                node.budget = max(node.budget, max_edits)
        self._forget()

    def match(self, word: str) -> tuple[tuple[int, int], ...]:
        """Return (term index, edit distance) for every term that matches `word` within the term's edit limit."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits:
                break
        return state.matches

    def _forget(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _State, char: str) -> _State:
        if len(self._states) >= MAX_STATES:
            self._forget()
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits if node.ending is node else edits + 1))
            frontier += [
                (child, edits + (edge_char != char))
                for edge_char, child in node.children.items()
            ]
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _State:
        """Get or create the state for the epsilon closure of `frontier`, reached by deleting term characters."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
                if node.ending:
                    frontier.append((node.ending, edits))
        key = frozenset(min_edits.items())
        if key not in self._states:
            matches = [
                (node.term[0], edits)
                for node, edits in min_edits.items()
                if node.term and edits <= node.term[1]
            ]
            self._states[key] = _State(min_edits, tuple(sorted(matches)))
        return self._states[key]
