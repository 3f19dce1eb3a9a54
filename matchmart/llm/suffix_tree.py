"""Suffix trees of number sequences, with constant-time longest common extensions."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols`` (numbers from 1), closed by a symbol smaller than all others."""

    def __init__(self, symbols: list[int]):
        self.symbols = [*symbols, 0]
        self._width = max(self.symbols) + 1
        self._build()
        self._tour()

    def _build(self) -> None:
        """Add one symbol after the other; leaves are created in the order of their suffixes.

        A node's edge is the stretch of symbols from ``start`` to ``end``; ``children`` finds a node by
        its parent and first symbol.
        """
        symbols, width, size = self.symbols, self._width, len(self.symbols)
        start, end, link, leaves, children = [0], [0], [0], [], {}
        node = edge = length = waiting = 0
        for here, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = here
                key = node * width + symbols[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(start)
                    inner = node
                else:
                    first = start[child]
                    reach = end[child] - first
                    if length >= reach:
                        node, edge, length = child, edge + reach, length - reach
                        continue
                    if symbols[first + length] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = children[key] = len(start)
                    start.append(first)
                    end.append(first + length)
                    link.append(0)
                    start[child] = first + length
                    children[inner * width + symbols[first + length]] = child
                    children[inner * width + symbol] = len(start)
                leaves.append(len(start))
                start.append(here)
                end.append(size)
                link.append(0)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner if child is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = here - waiting + 1
        self._edges = np.array(end) - np.array(start)
        self._leaves = np.array(leaves)
        keys = np.fromiter(children.keys(), np.int64, len(children))
        order = np.argsort(keys)
        self._kids = np.fromiter(children.values(), np.int64, len(children))[order]
        self._parents, self._firsts = keys[order] // width, keys[order] % width

    def _tour(self) -> None:
        """Walk around the tree, and prepare the least depth of every stretch of the walk."""
        nodes = len(self._edges)
        borders = np.searchsorted(self._parents, np.arange(nodes + 1)).tolist()
        kids, edges = self._kids.tolist(), self._edges.tolist()
        depth, seen, tour = [0] * nodes, [0] * nodes, []
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            seen[node] = len(tour)
            below = depth[node]
            tour.append(below)
            for child in reversed(kids[borders[node] : borders[node + 1]]):
                depth[child] = below + edges[child]
                stack += (~node, child)
        self._seen = np.array(seen)[self._leaves]
        self._least = [np.array(tour, np.int32)]
        step = 1
        while 2 * step <= len(tour):
            last = self._least[-1]
            self._least.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes starting at ``a`` and at ``b`` (different places) have in common.

        That is the depth of their leaves' lowest common ancestor: the least depth between them
        on the walk, covered by two stretches of one length.
        """
        first, last = np.minimum(self._seen[a], self._seen[b]), np.maximum(self._seen[a], self._seen[b]) + 1
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        result = np.zeros(len(first), np.int64)
        for k in np.unique(level):
            rows = level == k
            result[rows] = np.minimum(self._least[k][first[rows]], self._least[k][last[rows] - (1 << int(k))])
        return result

    def ranks(self, reverse: bool = False) -> list[int]:
        """Place of every suffix in sorted order; ``reverse`` turns the order of all symbols but the closing one."""
        if not reverse:
            ranks = np.empty(len(self._seen), np.int64)
            ranks[np.argsort(self._seen)] = np.arange(len(ranks))
            return ranks.tolist()
        order = np.lexsort((np.where(self._firsts == 0, self._width, self._firsts), self._parents))
        kids = self._kids[order].tolist()
        borders = np.searchsorted(self._parents, np.arange(len(self._edges) + 1)).tolist()
        place, stack = [0] * len(self._edges), [0]
        count = 0
        while stack:
            node = stack.pop()
            first, last = borders[node], borders[node + 1]
            if first == last:
                place[node] = count
                count += 1
            else:
                stack += kids[first:last]
        return np.array(place)[self._leaves].tolist()
