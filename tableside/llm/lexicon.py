"""Misspelling-tolerant lookup of words in a lexicon.

The lexicon is a trie, and one Levenshtein automaton runs over all of its
branches at once. A set of (trie node, edits so far) pairs is one state of the
combined machine; states and their steps are worked out when a word first needs
them and then kept, so a word costs one dictionary lookup per letter and is
given up at the first letter after which no term is in reach.
"""

from __future__ import annotations

from collections.abc import Iterable

SHORTEST_MISSPELT = 5


class FuzzyLexicon:
    """Finds the lexicon term within one edit of a word.

    Terms of fewer than ``SHORTEST_MISSPELT`` letters match exactly only.
    """

    def __init__(self, terms: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        self._terms: dict[int, str] = {}
        for term in sorted(set(terms)):
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            self._terms[node] = term
        self._numbers: dict[frozenset[tuple[int, int]], int] = {frozenset(): 0}
        self._states = [frozenset()]
        self._steps: list[dict[str, int]] = [{}]
        self._start = self._number({(0, 0)})

    def _number(self, pairs: set[tuple[int, int]]) -> int:
        """State for a set of pairs, after skipping term letters and dropping costlier repeats."""
        pairs |= {(child, 1) for node, edits in pairs if edits == 0 for child in self._children[node].values()}
        state = frozenset((node, edits) for node, edits in pairs if edits == 0 or (node, 0) not in pairs)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._steps.append({})
        return self._numbers[state]

    def _step(self, number: int, letter: str) -> int:
        after = set()
        for node, edits in self._states[number]:
            if letter in self._children[node]:
                after.add((self._children[node][letter], edits))
            if edits == 0:  # a letter too many, or another letter than the term's
                after.add((node, 1))
                after.update((child, 1) for child in self._children[node].values())
        self._steps[number][letter] = self._number(after)
        return self._steps[number][letter]

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its distance (0 or 1); the first in order among equals."""
        number = self._start
        for letter in word:
            following = self._steps[number].get(letter)
            number = self._step(number, letter) if following is None else following
            if number == 0:
                return None
        found = [(edits, self._terms[node]) for node, edits in self._states[number] if node in self._terms
                 and (edits == 0 or len(self._terms[node]) >= SHORTEST_MISSPELT)]
        return min(found)[::-1] if found else None
