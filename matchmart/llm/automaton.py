"""Suffix automata over sequences of symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of the added sequences.

    ``nexts[state]`` maps a symbol to the next state, ``links`` leads to the state of the
    longest suffix with other occurrences, ``lengths`` holds each state's longest string.
    State 0 is the empty string.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]] = ()):
        self.nexts: list[dict] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            self.add(sequence)

    def add(self, sequence: Iterable[Hashable]) -> None:
        state = 0
        for symbol in sequence:
            state = self._extend(state, symbol)

    def _new(self, length: int, link: int, nexts: dict) -> int:
        self.nexts.append(nexts)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.nexts) - 1

    def _split(self, state: int, symbol: Hashable, target: int) -> int:
        """The state for the shorter strings of ``target``, reached from ``state`` and its suffixes."""
        clone = self._new(self.lengths[state] + 1, self.links[target], dict(self.nexts[target]))
        self.links[target] = clone
        while state != -1 and self.nexts[state].get(symbol) == target:
            self.nexts[state][symbol] = clone
            state = self.links[state]
        return clone

    def _extend(self, last: int, symbol: Hashable) -> int:
        known = self.nexts[last].get(symbol)
        if known is not None:
            return known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, symbol, known)
        new = self._new(self.lengths[last] + 1, 0, {})
        state = last
        while state != -1 and symbol not in self.nexts[state]:
            self.nexts[state][symbol] = new
            state = self.links[state]
        if state != -1:
            target = self.nexts[state][symbol]
            exact = self.lengths[target] == self.lengths[state] + 1
            self.links[new] = target if exact else self._split(state, symbol, target)
        return new

    def step(self, state: int, length: int, symbol: Hashable) -> tuple[int, int]:
        """Longest match ending after ``symbol``, given the one before it, as (state, length)."""
        while symbol not in self.nexts[state]:
            state = self.links[state]
            if state == -1:
                return 0, 0
            length = self.lengths[state]
        return self.nexts[state][symbol], length + 1
