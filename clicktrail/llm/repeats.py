"""Find long byte strings that occur more than once in a corpus, by sorting suffixes.

Every window of ``length`` bytes has an anchor: the run of bytes inside it with the smallest
hash.  Equal windows have equal anchors, so only suffixes that start before an equal anchor
need sorting together.  Suffixes are compared through prefix hashes, which find the length
of a common beginning by binary search, and equal windows are confirmed byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clicktrail.llm.words import mixed

_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_PLACE_BITS = 20
_PLACES = np.uint64((1 << _PLACE_BITS) - 1)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def need(self, count: int) -> None:
        if len(self.up) < count:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(count, 1 << _PLACE_BITS), base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


_POWERS = _Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """The polynomial hash of every prefix of ``data``, the empty one first."""
    _POWERS.need(len(data) + 1)
    found = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _POWERS.up[: len(data)], out=found[1:])
    return found


@dataclass
class Segments:
    """Runs of window starts that share an anchor.

    Segment i covers the windows that start at ``first[i]`` up to ``first[i] + count[i] - 1``;
    ``anchor`` hashes the anchor, ``place`` is its distance from the first window, and
    ``content`` hashes all bytes that the windows cover.
    """

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    count: np.ndarray
    place: np.ndarray


def segments(data: np.ndarray, length: int) -> Segments | None:
    """Split the windows of ``data`` by their anchors; None if ``data`` is shorter than a window."""
    if len(data) < length:
        return None
    if len(data) > 1 << _PLACE_BITS:  # very long: in parts that share all but one byte of a window
        step = (1 << _PLACE_BITS) - length + 1
        starts = range(0, len(data) - length + 1, step)
        parts = [segments(data[i : i + step + length - 1], length) for i in starts]
        for i, part in zip(starts, parts):
            part.first += i
        return Segments(*(np.concatenate([getattr(p, f) for p in parts]) for f in Segments.__dataclass_fields__))
    size = length // 3
    prefix = prefix_hashes(data)
    runs = mixed((prefix[size:] - prefix[:-size]) * _POWERS.down[: len(prefix) - size])
    least = (runs & ~_PLACES) | np.arange(len(runs), dtype=np.uint64)
    width, span = length - size + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    places = (least & _PLACES).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
    count = np.diff(np.append(first, len(places)))
    ends = first + count - 1 + length
    content = mixed(mixed((prefix[ends] - prefix[first]) * _POWERS.down[first]) + (ends - first).astype(np.uint64))
    anchor = runs[places[first]]
    return Segments(anchor, content, first, count, places[first] - first)


class Suffixes:
    """Sorts suffixes of ``data`` by their first ``length`` bytes."""

    def __init__(self, data: bytes, length: int):
        self._data, self._length = data, length
        self._bytes = np.frombuffer(data, np.uint8)
        self._prefix = prefix_hashes(self._bytes)

    def hashes(self, at: np.ndarray) -> np.ndarray:
        """A hash of the ``length`` bytes from each place."""
        return mixed((self._prefix[at + self._length] - self._prefix[at]) * _POWERS.down[at])

    def _same(self, a: np.ndarray, b: np.ndarray, size) -> np.ndarray:
        """Whether the ``size`` bytes from ``a`` hash like those from ``b``."""
        prefix, down = self._prefix, _POWERS.down
        return (prefix[a + size] - prefix[a]) * down[a] == (prefix[b + size] - prefix[b]) * down[b]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes share from their start, up to ``length``."""
        low = np.where(self._same(a, b, self._length), self._length, 0)
        open_ = np.flatnonzero(low == 0)
        a, b = a[open_], b[open_]
        less, more = np.zeros(len(a), np.int64), np.full(len(a), self._length)
        for _ in range(self._length.bit_length()):
            middle = (less + more) // 2
            same = self._same(a, b, middle)
            less, more = np.where(same, middle, less), np.where(same, more, middle)
        low[open_] = less
        return low

    def sort(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The order of suffixes ``at`` within each group; equal groups must be neighbours.

        A mergesort that merges all pairs of runs at once: each suffix finds its place in the
        neighbouring run by binary search.
        """
        firsts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(firsts, len(group)))
        begin, size = np.repeat(firsts, sizes), np.repeat(sizes, sizes)
        own, order, run = np.arange(len(at)) - begin, np.arange(len(at)), 1
        while run < sizes.max(initial=0):
            right = (own // run) % 2 == 1
            start = own // (2 * run) * (2 * run)
            low = np.where(right, start, np.minimum(start + run, size))
            other = low.copy()
            high = np.where(right, start + run, np.minimum(start + 2 * run, size))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                a, b = at[order[open_]], at[order[begin[open_] + middle]]
                shared = self.common(a, b)
                equal = shared == self._length
                ends = np.minimum(shared, self._length - 1)
                after = np.where(equal, right[open_], self._bytes[a + ends] > self._bytes[b + ends])
                low[open_] = np.where(after, middle + 1, low[open_])
                high[open_] = np.where(after, high[open_], middle)
            target = begin + start + own % run + low - other
            merged = np.empty_like(order)
            merged[target] = order
            order, run = merged, 2 * run
        return order

    def repeated(self, at: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Which of the suffixes ``at`` begin with the same ``length`` bytes as another of their group."""
        found = np.zeros(len(at), bool)
        if len(at) < 2:
            return found
        order = self.sort(at, group)
        left, right = order[:-1], order[1:]
        pairs = np.flatnonzero((group[left] == group[right]) & self._same(at[left], at[right], self._length))
        left, right = left[pairs], right[pairs]
        by_place = np.lexsort((at[left], at[right] - at[left]))
        left, right = left[by_place], right[by_place]
        x, y = at[left], at[right]
        cuts = np.flatnonzero((x[1:] != x[:-1] + 1) | (y[1:] != y[:-1] + 1)) + 1
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(x)]):
            if i == j:
                continue
            a, b, size = int(x[i]), int(y[i]), int(x[j - 1] - x[i]) + self._length
            if self._data[a : a + size] == self._data[b : b + size]:
                found[left[i:j]] = found[right[i:j]] = True
            else:  # some hashes collide: look at each window
                for k in range(i, j):
                    a, b = int(x[k]), int(y[k])
                    if self._data[a : a + self._length] == self._data[b : b + self._length]:
                        found[left[k]] = found[right[k]] = True
        return found
