"""64-bit hashes of words and of word sequences, for operators that compare texts."""

from __future__ import annotations

import numpy as np
import xxhash

_MOST_WORDS = 200_000
_FIRST, _NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class WordHashes(dict):
    """The hash of each word (bytes), remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _FIRST
    values = (values ^ (values >> np.uint64(29))) * _NEXT
    return values ^ (values >> np.uint64(32))


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order."""
    count = len(hashes) - size + 1
    if count < 1:
        return hashes[:0]
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : i + count])
    return total


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted; a shorter text is one run, an empty one has none."""
    return np.unique(sequences(hashes, min(size, len(hashes)) or 1))


def joined(*columns: np.ndarray) -> np.ndarray:
    """A hash of each row of several columns of hashes."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = mixed(total + column)
    return total
