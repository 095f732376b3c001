"""Fuzzy term matching using a Levenshtein automaton intersected with a trie of the lexicon."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# Allow one edit per this many letters of a term. Shorter terms would produce too many false positives.
LETTERS_PER_EDIT = 5

# The DFA state cache is cleared when it exceeds this size, then rebuilt on demand.
_MAX_STATES = 50_000


@dataclass(eq=False)
class _TrieNode:
    """A trie node. `budget` is the maximum edit distance allowed for any term in its subtree."""

    children: dict[str, _TrieNode] = field(default_factory=dict)
    term: str | None = None
    budget: int = 0


# (trie node, edits used to reach it, character required to complete a pending transposition)
_NfaState = tuple[_TrieNode, int, str]


@dataclass(eq=False)
class _DfaState:
    """The set of NFA states reachable from the input consumed so far."""

    positions: frozenset[_NfaState]
    match: tuple[int, str] | None
    next: dict[str, _DfaState] = field(default_factory=dict)


class FuzzyLexicon:
    """Matches words to terms within `max_edits` insertions, deletions, substitutions or adjacent transpositions.

    The product of the trie and the automaton is lazily converted to a DFA, so a lookup takes one transition
    per character regardless of lexicon size, and exits as soon as no term can match.
    """

    def __init__(self, terms: Iterable[str], max_edits: int = 1):
        self._max_edits = max_edits
        self._root = _TrieNode()
        for term in terms:
            path = [self._root]
            for char in term:
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            path[-1].term = term
            for node in path:
                node.budget = max(node.budget, self._tolerance(term))
        self._forget_states()

    def match(self, word: str) -> tuple[int, str] | None:
        """Return (edit distance, term) for the closest match, or None. Ties are broken lexicographically."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.next.get(char) or self._read(state, char)
            if not state.positions:
                return None
        return state.match

    def _read(self, state: _DfaState, char: str) -> _DfaState:
        next_states: list[_NfaState] = []
        for node, edits, pending_char in state.positions:
            if pending_char:
                next_states += [(node, edits, "")] if char == pending_char else []
                continue
            next_states.append((node, edits + 1, ""))
            for edge, child in node.children.items():
                next_states.append((child, edits + (edge != char), ""))
                if char in child.children:
                    next_states.append((child.children[char], edits + 1, edge))
        state.next[char] = self._state_of(next_states)
        return state.next[char]

    def _state_of(self, worklist: list[_NfaState]) -> _DfaState:
        """Return the DFA state for the epsilon closure (deletions) of `worklist`, pruned to the edit budget."""
        closure: set[_NfaState] = set()
        while worklist:
            node, edits, pending_char = nfa_state = worklist.pop()
            if edits <= node.budget and nfa_state not in closure:
                closure.add(nfa_state)
                worklist += (
                    []
                    if pending_char
                    else [(child, edits + 1, "") for child in node.children.values()]
                )
        key = frozenset(closure)
        if key not in self._states:
            candidates = [
                (edits, node.term)
                for node, edits, pending_char in key
                if node.term and not pending_char
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self._tolerance(term)
            ]
            self._states[key] = _DfaState(key, min(matches, default=None))
        return self._states[key]

    def _forget_states(self) -> None:
        self._states: dict[frozenset[_NfaState], _DfaState] = {}
        self._start = self._state_of([(self._root, 0, "")])

    def _tolerance(self, term: str) -> int:
        return min(self._max_edits, len(term) // LETTERS_PER_EDIT)
