"""A lexicon as a trie that also accepts misspelled terms.

A Levenshtein automaton accepts every word within so many edits of a term. Walking it
together with the trie of all terms gives one automaton for the whole lexicon; its states
are built when a word first needs them and kept, so most characters cost one lookup.
"""

from typing import NamedTuple

EXACT, MISSPELLED = 1, 2


class Term(NamedTuple):
    text: str
    stem: bool = False  # a stem also matches every longer word that starts with it

    @property
    def edits(self) -> int:
        """How many edits still count as this term; stems and short words allow none."""
        return 0 if self.stem or len(self.text) < 5 else 1 if len(self.text) < 9 else 2


class _Node:
    __slots__ = ("next", "term", "stem", "edits")

    def __init__(self):
        self.next, self.term, self.stem, self.edits = {}, None, False, 0


class Lexicon:
    def __init__(self, terms: list[Term]):
        self.terms, self._nodes = terms, [_Node()]
        for term in terms:
            node = self._nodes[0]
            node.edits = max(node.edits, term.edits)
            for char in term.text:
                if char not in node.next:
                    node.next[char] = len(self._nodes)
                    self._nodes.append(_Node())
                node = self._nodes[node.next[char]]
                node.edits = max(node.edits, term.edits)
            node.term, node.stem = term, node.stem or term.stem
        self._chars = {char for term in terms for char in term.text}
        start = self._closed({(0, 0)})
        self._ids, self._states, self._steps = {start: 0}, [start], [{}]

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """With every place reachable by leaving out characters of a term."""
        found, open_ = set(state), list(state)
        while open_:
            at, edits = open_.pop()
            for child in self._nodes[at].next.values():
                place = (child, edits + 1)
                if edits < self._nodes[child].edits and place not in found:
                    found.add(place)
                    open_.append(place)
        return frozenset(found)

    def _step(self, state: int, char: str | None) -> int:
        after = set()
        for at, edits in self._states[state]:
            node = self._nodes[at]
            if node.stem and edits == 0:
                after.add((at, 0))  # what follows a stem doesn't matter
            if edits < node.edits:
                after.add((at, edits + 1))
            for own, child in node.next.items():
                if own == char:
                    after.add((child, edits))
                elif edits < self._nodes[child].edits:
                    after.add((child, edits + 1))
        closed = self._closed(after)
        if closed not in self._ids:
            self._ids[closed] = len(self._states)
            self._states.append(closed)
            self._steps.append({})
        self._steps[state][char] = self._ids[closed]
        return self._ids[closed]

    def match(self, word: str) -> int:
        """EXACT, MISSPELLED or 0 for a lower-case word."""
        state = 0
        for char in word:
            char = char if char in self._chars else None
            state = self._steps[state].get(char) or self._step(state, char)
            if not self._states[state]:
                return 0
        best = 0
        for at, edits in self._states[state]:
            term = self._nodes[at].term
            if term and edits == 0:
                return EXACT
            if term and edits <= term.edits:
                best = MISSPELLED
        return best
