"""A generalised suffix automaton: the minimal automaton that accepts every substring of a set of sequences."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, with fewer than two states and three transitions per symbol.

    Each state represents the substrings that share a set of end positions. The longest has `length[state]` symbols
    and the others are its suffixes. The suffix link `link[state]` points to the state of the next shorter suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.link = array("i", [-1])
        self.length = array("i", [0])
        edges: list[dict[int, int]] = [{}]
        for sequence in sequences:
            last = ROOT
            for symbol in sequence:
                last = self._extend(edges, last, symbol)
        self._first_edge = array("i", accumulate(map(len, edges), initial=0))
        self._symbols = array(
            "i", (symbol for out_edges in edges for symbol in sorted(out_edges))
        )
        self._targets = array(
            "i",
            (out_edges[symbol] for out_edges in edges for symbol in sorted(out_edges)),
        )

    def _add_state(
        self,
        edges: list[dict[int, int]],
        out_edges: dict[int, int],
        link: int,
        length: int,
    ) -> int:
        edges.append(out_edges)
        self.link.append(link)
        self.length.append(length)
        return len(edges) - 1

    def _extend(self, edges: list[dict[int, int]], state: int, symbol: int) -> int:
        if symbol in edges[state]:
            return self._exact_successor(edges, state, symbol)
        new_state = self._add_state(edges, {}, ROOT, self.length[state] + 1)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(edges, state, symbol)
        return new_state

    def _exact_successor(
        self, edges: list[dict[int, int]], state: int, symbol: int
    ) -> int:
        """Return the successor on `symbol` with length `length[state] + 1`, cloning a longer state if needed."""
        target = edges[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            edges, dict(edges[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def matches(
        self, symbols: Iterable[int], at_most: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each symbol."""
        link, length = self.link, self.length
        first_edge = self._first_edge
        edge_symbols = self._symbols
        targets = self._targets
        state, match_length = ROOT, 0
        for symbol in symbols:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(edge_symbols, symbol, first_edge[state], end)
                if edge < end and edge_symbols[edge] == symbol:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = length[state]
            if at_most and match_length > at_most:
                match_length = at_most
                if length[link[state]] >= match_length:
                    state = link[state]
            yield state, match_length
