"""Fuzzy lexicon matching using a Levenshtein automaton over the lexicon's trie.

Each state of the product automaton holds the trie nodes reachable from the input so far, with their
edit counts. States and transitions are built lazily and cached, after which matching a word costs
one lookup per character, regardless of lexicon size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Suffix marking an entry as a stem, which matches any word with that prefix and allows no edits.
STEM_WILDCARD = "*"

# Leetspeak substitutions used to evade filters. They do not count as edits.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

_MAX_STATES = 100_000

# (trie node, edit count, pending character required to complete a transposition)
Position = tuple[int, int, str]


class LexiconMatcher:
    """Matches words to lexicon entries within an edit distance.

    An edit is an insertion, deletion, substitution or adjacent transposition. An entry allows one
    edit for each threshold in ``edit_lengths`` that its length meets.
    """

    def __init__(
        self, entries: Iterable[str], edit_lengths: Sequence[int] = (5, 10)
    ) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._most_edits = [0]
        self._ends: dict[int, tuple[str, int]] = {}
        self._stems: dict[int, str] = {}
        for entry in entries:
            is_stem = entry.endswith(STEM_WILDCARD)
            max_edits = (
                0 if is_stem else sum(len(entry) >= length for length in edit_lengths)
            )
            node = self._insert(entry.removesuffix(STEM_WILDCARD), max_edits)
            if is_stem:
                self._stems[node] = entry
            else:
                self._ends[node] = entry, max_edits
        self._forget_states()

    def matches(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return each entry that matches ``word`` within its edit limit, with the edit distance."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state, transitions = 1, self._moves
        for char in word:
            next_state = transitions[state].get(char)
            if next_state is None:
                next_state = self._state_of(self._step(self._states[state], char))
                transitions[state][char] = next_state
            if not next_state:
                return ()
            state = next_state
        return self._accepted[state]

    def _insert(self, word: str, max_edits: int) -> int:
        path = [0]
        for char in word:
            path.append(self._children[path[-1]].setdefault(char, len(self._children)))
            if path[-1] == len(self._children):
                self._children.append({})
                self._most_edits.append(0)
        for node in path:
            self._most_edits[node] = max(self._most_edits[node], max_edits)
        return path[-1]

    def _forget_states(self) -> None:
        """Reset the state cache to the dead state (0) and the start state (1)."""
        self._numbers: dict[tuple[Position, ...], int] = {}
        self._states: list[tuple[Position, ...]] = []
        self._moves: list[dict[str, int]] = []
        self._accepted: list[tuple[tuple[str, int], ...]] = []
        self._state_of([])
        self._state_of([(0, 0, "")])

    def _step(self, state: Iterable[Position], char: str) -> list[Position]:
        variants = char + LEET_SUBSTITUTIONS.get(char, "")
        positions = []
        for node, edits, pending in state:
            children = self._children[node]
            if pending == STEM_WILDCARD:
                positions.append((node, edits, pending))
            elif pending:
                positions += [(node, edits, "")] * (pending in variants)
            else:
                positions += [
                    (children[c], edits, "") for c in variants if c in children
                ]
                if edits < self._most_edits[node]:
                    positions.append((node, edits + 1, ""))
                    for label, child in children.items():
                        positions.append((child, edits + 1, ""))
                        edges = self._children[child]
                        positions += [
                            (edges[c], edits + 1, label) for c in variants if c in edges
                        ]
        return positions

    def _state_of(self, positions: list[Position]) -> int:
        """Return the state id for the epsilon closure of ``positions`` (skipping entry letters)."""
        min_edits: dict[tuple[int, str], int] = {}
        while positions:
            node, edits, pending = positions.pop()
            if edits < min_edits.get((node, pending), self._most_edits[node] + 1):
                min_edits[node, pending] = edits
                if not pending and edits < self._most_edits[node]:
                    positions += [
                        (child, edits + 1, "")
                        for child in self._children[node].values()
                    ]
                if not edits and node in self._stems:
                    min_edits[node, STEM_WILDCARD] = 0
        state = tuple(
            sorted(
                (node, edits, pending) for (node, pending), edits in min_edits.items()
            )
        )
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            self._accepted.append(tuple(self._entries_at(state)))
        return self._numbers[state]

    def _entries_at(self, state: Iterable[Position]) -> Iterable[tuple[str, int]]:
        for node, edits, pending in state:
            if pending == STEM_WILDCARD:
                yield self._stems[node], 0
            elif not pending and node in self._ends and edits <= self._ends[node][1]:
                yield self._ends[node][0], edits
