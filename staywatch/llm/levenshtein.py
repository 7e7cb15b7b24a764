"""Fuzzy word lookup using a Levenshtein automaton over a lexicon's trie.

Each state of the product automaton is a set of trie nodes with the edit distance to each. States and
transitions are computed lazily and cached, so a lookup costs one dictionary access per letter, and
most words reach a dead state after three or four letters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

# A term ending in this wildcard is a stem: it also matches any longer word with that prefix.
STEM_WILDCARD = "*"

# The state cache is cleared when it exceeds this size.
MAX_STATES = 200_000


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms must match exactly to avoid false positives."""
    length = len(term.removesuffix(STEM_WILDCARD)) - 2 * term.endswith(STEM_WILDCARD)
    return 0 if length < 5 else 1 if length < 9 else 2


@dataclass(eq=False)
class _TrieNode:
    """``budget`` is the largest edit distance allowed in this subtree. ``words`` and ``stems`` index the terms ending here."""

    budget: int = 0
    children: dict[str, _TrieNode] = field(default_factory=dict)
    words: list[int] = field(default_factory=list)
    stems: list[int] = field(default_factory=list)


@dataclass(eq=False)
class _AutomatonState:
    """``stem`` is the best stem match so far, and ``match`` is the best match for a word ending in this state."""

    spent: dict[_TrieNode, int]
    stem: tuple[int, int] | None
    match: tuple[int, int] | None
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class FuzzyLexicon:
    """Finds the term closest to a word, within each term's :func:`max_edit_distance`."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._budgets = [max_edit_distance(term) for term in terms]
        self._root = _TrieNode(max(self._budgets, default=0))
        for term_index, term in enumerate(terms):
            node = self._root
            for letter in term.removesuffix(STEM_WILDCARD):
                node = node.children.setdefault(letter, _TrieNode())
                node.budget = max(node.budget, self._budgets[term_index])
            (node.stems if term.endswith(STEM_WILDCARD) else node.words).append(
                term_index
            )
        self._forget()

    def closest(self, word: str) -> tuple[int, int] | None:
        """Return the edit distance and index of the closest term, or ``None``. Ties go to the lowest index."""
        if len(self._states) > MAX_STATES:
            self._forget()
        state = self._start
        for letter in word:
            if not state.spent:
                break
            state = state.moves.get(letter) or self._move(state, letter)
        return state.match

    def _forget(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._start = self._state([(self._root, 0)], None)

    def _move(self, state: _AutomatonState, letter: str) -> _AutomatonState:
        frontier = [(node, edits + 1) for node, edits in state.spent.items()]
        for node, edits in state.spent.items():
            frontier += [
                (child, edits + (label != letter))
                for label, child in node.children.items()
            ]
        state.moves[letter] = self._state(frontier, state.stem)
        return state.moves[letter]

    def _state(
        self, frontier: list[tuple[_TrieNode, int]], stem: tuple[int, int] | None
    ) -> _AutomatonState:
        """Get or create the state for these nodes and all nodes reachable from them by deletions (the epsilon closure)."""
        distances: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, node.budget + 1):
                distances[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(distances.items()), stem
        if key not in self._states:
            stem = self._best(
                [
                    (edits, term_index)
                    for node, edits in distances.items()
                    for term_index in node.stems
                ],
                stem,
            )
            match = self._best(
                [
                    (edits, term_index)
                    for node, edits in distances.items()
                    for term_index in node.words
                ],
                stem,
            )
            self._states[key] = _AutomatonState(distances, stem, match)
        return self._states[key]

    def _best(
        self, candidates: list[tuple[int, int]], previous_best: tuple[int, int] | None
    ) -> tuple[int, int] | None:
        allowed = [
            (edits, term_index)
            for edits, term_index in candidates
            if edits <= self._budgets[term_index]
        ]
        return min(
            [*allowed, previous_best] if previous_best else allowed, default=None
        )
