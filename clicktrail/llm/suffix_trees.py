"""Longest common extensions and maximal repetitions of a sequence, by suffix trees."""

from __future__ import annotations

import numpy as np

_END = -1


class SuffixTree:
    """The suffix tree of a sequence of numbers from 0 up, built from left to right (Ukkonen).

    A tour of the tree meets the suffixes in sorted order.  The lowest common ancestor of two
    leaves is the shallowest node that the tour meets between them, so one table of minima over
    powers of two answers any number of queries in constant time each.
    """

    def __init__(self, items: list[int]):
        self._items = [*items, _END]
        self._grow()
        self.order, depths = self._tour(1)
        self.rank = np.empty(len(items), np.int64)
        self.rank[self.order] = np.arange(len(items))
        self._minima = [depths]
        while 2 << (len(self._minima) - 1) <= len(depths):
            last, step = self._minima[-1], 1 << (len(self._minima) - 1)
            self._minima.append(np.minimum(last[:-step], last[step:]))

    def _grow(self) -> None:
        """Add one item after another; ``node``, ``edge`` and ``along`` name the longest suffix yet without a leaf."""
        items, size = self._items, len(self._items)
        first, last, link, below = [0], [0], [0], [{}]
        node = edge = along = waiting = 0
        for i, item in enumerate(items):
            waiting, fresh = waiting + 1, 0
            while waiting:
                if not along:
                    edge = i
                children = below[node]
                child = children.get(items[edge])
                if child is None:
                    children[items[edge]] = len(first)
                    first.append(i), last.append(size), link.append(0), below.append(None)
                    if fresh:
                        link[fresh] = node
                        fresh = 0
                else:
                    start = first[child]
                    span = last[child] - start
                    if along >= span:
                        node, edge, along = child, edge + span, along - span
                        continue
                    if items[start + along] == item:
                        along += 1
                        if fresh:
                            link[fresh] = node
                        break
                    middle = len(first)
                    children[items[edge]] = middle
                    first[child] = start + along
                    first += [start, i]
                    last += [start + along, size]
                    link += [0, 0]
                    below += [{items[start + along]: child, item: middle + 1}, None]
                    if fresh:
                        link[fresh] = middle
                    fresh = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along, edge = along - 1, i - waiting + 1
        self._first, self._last, self._below = first, last, below

    def _tour(self, direction: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of a tour, and the depth of the shallowest node between neighbours.

        With ``direction`` -1, larger items come first; the end of the sequence precedes all items.
        """
        first, last, below, size = self._first, self._last, self._below, len(self._items)
        order, depths, after_leaf = [], [], False
        open_ = [(0, 0)]
        while open_:
            node, depth = open_.pop()
            if after_leaf:  # the parent of this node is the lowest that the last leaf shares with the next
                depths.append(depth)
                after_leaf = False
            depth += last[node] - first[node]
            children = below[node]
            if children is None:
                order.append(size - depth)
                after_leaf = True
                continue
            items = sorted(children, reverse=direction > 0)
            if direction < 0 and items[0] == _END:
                items.append(items.pop(0))
            open_ += [(children[item], depth) for item in items]
        # the suffix that holds the end alone comes first
        return np.array(order[1:], np.int64), np.array(depths[1:], np.int64)

    def rank_with_larger_first(self) -> np.ndarray:
        """The place of every suffix when items are compared the other way round."""
        order, _ = self._tour(-1)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return rank

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items the suffixes from ``a`` share with those from ``b``; 0 for one past the end."""
        size = len(self.rank)
        found = np.zeros(len(a), np.int64)
        inside = np.flatnonzero((a < size) & (b < size))
        x, y = self.rank[a[inside]], self.rank[b[inside]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        levels = np.frexp((high - low).astype(np.float64))[1] - 1
        for level in np.unique(levels):
            own = np.flatnonzero(levels == level)
            table = self._minima[level]
            found[inside[own]] = np.minimum(table[low[own]], table[high[own] - (1 << int(level))])
        return found


def _next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix, where the next smaller one starts: its longest Lyndon word ends there."""
    ends, open_ = [len(rank)] * len(rank), []
    for i, value in enumerate(rank.tolist()):
        while open_ and open_[-1][0] > value:
            ends[open_.pop()[1]] = i
        open_.append((value, i))
    return np.array(ends, np.int64)


def runs(items: list[int], shortest: int = 2) -> np.ndarray:
    """All maximal repetitions of at least ``shortest`` items: rows of start, length and smallest period.

    A repetition holds its period twice or more and can't be extended.  Each one has a root that
    is the longest Lyndon word from its place, in one of the two orders of the items.  So the
    longest Lyndon words, two for each place, are all candidates; each is extended in both
    directions by the trees of the sequence and of its reversal.
    """
    size = len(items)
    if size < 2:
        return np.empty((0, 3), np.int64)
    tree, back = SuffixTree(items), SuffixTree(items[::-1])
    places = np.arange(size)
    found = []
    for rank in (tree.rank, tree.rank_with_larger_first()):
        ends = _next_smaller(rank)
        first, ends = places[ends < size], ends[ends < size]
        period = ends - first
        right = tree.common(first, ends)
        left = back.common(size - first, size - ends)
        length = left + period + right
        real = (length >= 2 * period) & (length >= shortest)
        found.append(np.stack([first - left, length, period], axis=1)[real])
    return np.unique(np.concatenate(found), axis=0)
