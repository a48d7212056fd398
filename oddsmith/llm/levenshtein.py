"""Vectorised fuzzy matching of words against a lexicon by edit distance.

The Levenshtein automaton is intersected with the lexicon's trie: a product state is the set of trie
nodes reachable from the characters read so far, each with its minimum edit count. DFA states are
built lazily on first use, so matching costs one table lookup per character, regardless of lexicon
size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oddsmith.llm.words import lengths_to_offsets, to_byte_buffers

NO_TERM = -1

_UNKNOWN, _DEAD = -1, 0
_UNKNOWN_CHAR = 0


@dataclass(eq=False)
class _TrieNode:
    """Trie node whose ``budget`` is the largest edit distance allowed by a term in its subtree."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: int = NO_TERM


class LexiconAutomaton:
    """Matches words against lexicon terms, each with its own maximum edit distance."""

    def __init__(self, max_edits: Mapping[str, int]):
        self._max_edits = dict(max_edits)
        self._budgets = list(max_edits.values())
        alphabet = sorted({ord(letter) for term in max_edits for letter in term})
        self._letters = np.full(max(alphabet, default=0) + 2, _UNKNOWN_CHAR, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        root = _TrieNode(budget=max(self._budgets, default=0))
        for term_idx, (term, budget) in enumerate(max_edits.items()):
            node = root
            for letter in term:
                node = node.children.setdefault(
                    int(self._letters[ord(letter)]), _TrieNode()
                )
                node.budget = max(node.budget, budget)
            node.term = term_idx

        self._states: list[dict[_TrieNode, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._moves = np.full((64, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._outcomes = np.zeros((64, 2), np.int32)
        self._state([])
        self._start = self._state([(root, 0)])

    def __reduce__(self) -> tuple:
        return LexiconAutomaton, (self._max_edits,)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (or ``NO_TERM``) and the edit distance.

        Ties resolve to the term listed first.
        """
        code_points = to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le")
        letters = self._letters.take(np.frombuffer(code_points, "<u4"), mode="clip")
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        position, end = offsets[:-1].copy(), offsets[1:]
        state = np.full(len(words), self._start)
        active = np.flatnonzero(position < end)
        while len(active):
            state[active] = self._advance(state[active], letters[position[active]])
            position[active] += 1
            active = active[(state[active] != _DEAD) & (position[active] < end[active])]
        edits, terms = self._outcomes[state].T
        return terms, edits

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        uncached = self._moves[states, letters] == _UNKNOWN
        for state, letter in set(
            zip(states[uncached].tolist(), letters[uncached].tolist())
        ):
            frontier = []
            for node, edits in self._states[state].items():
                frontier.append((node, edits + 1))
                frontier += [
                    (child, edits + (label != letter))
                    for label, child in node.children.items()
                ]
            target = self._state(frontier)
            self._moves[state, letter] = target
        return self._moves[states, letters]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the state id for the frontier's epsilon closure (skipped term letters)."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        state_id = self._numbers.setdefault(
            frozenset(min_edits.items()), len(self._states)
        )
        if state_id == len(self._states):
            self._add(min_edits)
        return state_id

    def _add(self, state: dict[_TrieNode, int]) -> None:
        if len(self._states) == len(self._moves):
            self._moves = np.vstack([self._moves, np.full_like(self._moves, _UNKNOWN)])
            self._outcomes = np.vstack([self._outcomes, self._outcomes])
        accepted = [
            (edits, node.term)
            for node, edits in state.items()
            if node.term != NO_TERM and edits <= self._budgets[node.term]
        ]
        self._outcomes[len(self._states)] = min(accepted, default=(0, NO_TERM))
        self._states.append(state)
