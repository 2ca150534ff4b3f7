"""Fuzzy lexicon matching using Levenshtein automata intersected with a trie (Schulz and Mihov, 2002).

Each automaton state is the set of trie nodes reachable from the input so far, with the minimum edit distance to
each. States are built lazily and cached, so matching a word costs one lookup per character.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# Maps leetspeak characters to the letters they can replace at zero edit cost.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}


class Term(NamedTuple):
    """A whole word, or a stem that matches any word with that prefix."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        """Maximum edit distance. Zero for short words and stems, which would produce too many false positives."""
        return (
            0 if self.is_stem or len(self.text) < 4 else 1 if len(self.text) < 8 else 2
        )


class Match(NamedTuple):
    edits: int
    term: Term


@dataclass(eq=False)
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: Term | None = None
    any_ending: "_Node | None" = None
    max_edits: int = 0


# A trie node and the character required next to complete a pending transposition, if any.
_SearchState = tuple[_Node, str]


@dataclass(eq=False)
class _State:
    edits: dict[_SearchState, int]
    match: Match | None
    following: dict[str, "_State"] = field(default_factory=dict)


class LexiconAutomaton:
    """Matches words against terms. An edit is an insertion, deletion, substitution or adjacent transposition."""

    def __init__(self, terms: Sequence[Term], max_states: int = 50_000) -> None:
        self._root = _Node()
        for term in terms:
            self._plant(term)
        self._max_states = max_states
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit limit, or None. Ties are broken by term sort order."""
        if len(self._states) > self._max_states:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.edits:
                break
        return state.match

    def _plant(self, term: Term) -> None:
        path = [self._root]
        for char in term.text:
            path.append(path[-1].children.setdefault(char, _Node()))
        for node in path:
            node.max_edits = max(node.max_edits, term.max_edits)
        if term.is_stem:
            path[-1].any_ending = _Node(term=term)
        else:
            path[-1].term = term

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _State] = {}
        self._start = self._state_of([(self._root, "", 0)])

    def _advance(self, state: _State, char: str) -> _State:
        variants = char + LOOK_ALIKES.get(char, "")
        frontier = []
        for (node, pending_char), edits in state.edits.items():
            if pending_char:
                frontier += [(node, "", edits)] if pending_char in variants else []
                continue
            frontier.append(
                (node, "", edits if node.term and node.term.is_stem else edits + 1)
            )
            for expected, child in node.children.items():
                frontier.append((child, "", edits + (expected not in variants)))
                frontier += [
                    (child.children[variant], expected, edits + 1)
                    for variant in variants
                    if variant in child.children
                ]
        state.following[char] = self._state_of(frontier)
        return state.following[char]

    def _state_of(self, frontier: list[tuple[_Node, str, int]]) -> _State:
        """Return the state for the epsilon closure of ``frontier``: everything reachable without consuming input."""
        min_edits: dict[_SearchState, int] = {}
        while frontier:
            node, pending_char, edits = frontier.pop()
            if edits < min_edits.get((node, pending_char), node.max_edits + 1):
                min_edits[node, pending_char] = edits
                if not pending_char:
                    frontier += [
                        (child, "", edits + 1) for child in node.children.values()
                    ]
                    frontier += (
                        [(node.any_ending, "", edits)] if node.any_ending else []
                    )
        matches = (
            Match(edits, node.term)
            for (node, pending_char), edits in min_edits.items()
            if node.term and not pending_char and edits <= node.term.max_edits
        )
        return self._states.setdefault(
            frozenset(min_edits.items()), _State(min_edits, min(matches, default=None))
        )
