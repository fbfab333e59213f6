"""Fuzzy matching of words against a lexicon by edit distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playledger.llm.arrays import sizes_to_offsets
from playledger.llm.texts import byte_view

# A term ending in this wildcard is a stem: it matches any longer word with that prefix.
SUFFIX_WILDCARD = "~"
NO_TERM = -1

_DEAD, _UNEXPLORED = 0, -1


def allowed_edits(term: str) -> int:
    """Return the edit distance limit: 0 for short terms and stems, to avoid false positives."""
    return (
        0
        if term.endswith(SUFFIX_WILDCARD) or len(term) < 5
        else 1 if len(term) < 9 else 2
    )


@dataclass(eq=False)
class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed by any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    any_ending: _TrieNode | None = None
    term: int = NO_TERM
    budget: int = 0


class LexiconAutomaton:
    """The Levenshtein automaton of a word, intersected with the trie of a lexicon.

    A state is the set of trie nodes reachable from the input so far within their edit budgets, each
    with its minimum number of insertions, deletions and substitutions. DFA states are built lazily,
    so that all words in a batch advance with one table lookup per character.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self._terms = terms
        self._alphabet = sorted(set("".join(terms)))
        self._states: list[dict[_TrieNode, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._outcomes: list[tuple[int, int]] = []
        self._moves = np.full((64, len(self._alphabet) + 1), _UNEXPLORED, np.int32)
        self._state([])
        self._start = self._state([(_build_trie(terms), 0)])

    def match(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term id (or `NO_TERM`) and its edit distance.

        Ties resolve to the earliest term in the lexicon.
        """
        text = byte_view(words)[0].tobytes().decode()
        code_points = pa.array(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        alphabet = pa.array([ord(char) for char in self._alphabet], pa.uint32())
        symbols = pc.index_in(code_points, alphabet).fill_null(len(alphabet)).to_numpy()
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())

        states = np.full(len(words), self._start)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(np.diff(offsets))
        while len(active):
            states[active] = self._advance(states[active], symbols[positions[active]])
            positions[active] += 1
            active = active[
                (states[active] != _DEAD) & (positions[active] < offsets[active + 1])
            ]
        edits, term_ids = np.array(self._outcomes)[states].T
        return term_ids, edits

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._moves[states, symbols] == _UNEXPLORED
        for state, symbol in set(
            zip(states[uncached].tolist(), symbols[uncached].tolist())
        ):
            char = self._alphabet[symbol] if symbol < len(self._alphabet) else None
            next_state = self._state(_get_transitions(self._states[state], char))
            self._moves[state, symbol] = next_state
        return self._moves[states, symbols]

    def _state(self, pending: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the state id for these nodes' epsilon closure under deletions."""
        closure: dict[_TrieNode, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < closure.get(node, node.budget + 1):
                closure[node] = edits
                pending += [(child, edits + 1) for child in node.children.values()]
        state_id = self._numbers.setdefault(
            frozenset(closure.items()), len(self._states)
        )
        if state_id == len(self._states):
            terminals = [
                (edits, node.term)
                for node, edits in closure.items()
                if node.term != NO_TERM
            ]
            matches = [
                pair
                for pair in terminals
                if pair[0] <= allowed_edits(self._terms[pair[1]])
            ]
            self._states.append(closure)
            self._outcomes.append(min(matches, default=(0, NO_TERM)))
        if state_id == len(self._moves):
            self._moves = np.vstack(
                [self._moves, np.full_like(self._moves, _UNEXPLORED)]
            )
        return state_id


def _build_trie(terms: Sequence[str]) -> _TrieNode:
    root = _TrieNode()
    for term_id, term in enumerate(terms):
        path = [root]
        for char in term.removesuffix(SUFFIX_WILDCARD):
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        for node in path:
            node.budget = max(node.budget, allowed_edits(term))
        if term.endswith(SUFFIX_WILDCARD):
            wildcard_node = path[-1].any_ending = _TrieNode(term=term_id)
            wildcard_node.any_ending = wildcard_node
        else:
            path[-1].term = term_id
    return root


def _get_transitions(
    state: dict[_TrieNode, int], char: str | None
) -> list[tuple[_TrieNode, int]]:
    """Return the transitions on `char` as an insertion, match, substitution or wildcard match."""
    transitions = []
    for node, edits in state.items():
        transitions.append((node, edits + 1))
        transitions += [
            (child, edits + (label != char)) for label, child in node.children.items()
        ]
        if node.any_ending:
            transitions.append((node.any_ending, edits))
    return transitions
