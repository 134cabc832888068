"""Fuzzy lexicon lookup within a bounded Levenshtein distance."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# The DFA state cache is reset once it exceeds this size.
_MAX_CACHED_STATES = 100_000


@dataclass(eq=False, slots=True)
class _TrieNode:
    """A trie node. ``budget`` is the maximum edit distance allowed by any term in its subtree."""

    budget: int = 0
    term: str | None = None
    children: dict[str, _TrieNode] = field(default_factory=dict)


@dataclass(eq=False, slots=True)
class _State:
    """A DFA state: the trie nodes reachable from the input so far, with their edit distances."""

    reached: dict[_TrieNode, int]
    match: tuple[str, int] | None
    moves: dict[str, _State] = field(default_factory=dict)


class LexiconAutomaton:
    """The Levenshtein automata of all terms, intersected with the terms' trie.

    Terms with a common prefix share states, and a branch is pruned once it exceeds its edit budget.
    The product automaton is determinized lazily, so with a warm cache a word costs one lookup per
    character, regardless of lexicon size.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]):
        self._edits_by_term = dict(max_edits_by_term)
        self._root = _TrieNode(max(max_edits_by_term.values(), default=0))
        for term, max_edits in max_edits_by_term.items():
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _TrieNode())
                node.budget = max(node.budget, max_edits)
            node.term = term
        self._restart()

    def __reduce__(self):
        return type(self), (self._edits_by_term,)

    def closest(self, word: str) -> tuple[str, int] | None:
        """Return the closest matching term and its distance, breaking ties lexicographically."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._restart()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.reached:
                return None
        return state.match

    def _restart(self) -> None:
        self._states: dict[frozenset, _State] = {}
        reachable: dict[_TrieNode, int] = {}
        _add_reachable_nodes(reachable, self._root, 0)
        self._start = self._state(reachable)

    def _move(self, state: _State, char: str) -> _State:
        reachable: dict[_TrieNode, int] = {}
        for node, edits in state.reached.items():
            _add_reachable_nodes(reachable, node, edits + 1)
            for expected, child in node.children.items():
                _add_reachable_nodes(reachable, child, edits + (expected != char))
        state.moves[char] = self._state(reachable)
        return state.moves[char]

    def _state(self, reachable: dict[_TrieNode, int]) -> _State:
        key = frozenset(reachable.items())
        if key not in self._states:
            candidates = (
                (edits, node.term)
                for node, edits in reachable.items()
                if node.term is not None
            )
            best = min(
                (c for c in candidates if c[0] <= self._edits_by_term[c[1]]),
                default=None,
            )
            self._states[key] = _State(reachable, best and best[::-1])
        return self._states[key]


def _add_reachable_nodes(
    reachable: dict[_TrieNode, int], node: _TrieNode, edits: int
) -> None:
    """Add a node and the descendants reachable by deletions within the edit budget."""
    if edits < reachable.get(node, node.budget + 1):
        reachable[node] = edits
        if edits < node.budget:
            for child in node.children.values():
                _add_reachable_nodes(reachable, child, edits + 1)
