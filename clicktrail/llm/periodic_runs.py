"""Find stretches of text that repeat one phrase over and over, and keep the phrase once.

Words are numbered from 0 and compared byte for byte; blanks between them are the space and the
ASCII controls from tab to carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicktrail.llm.batches import map_batches, text_column
from clicktrail.llm.suffix_trees import runs
from clicktrail.llm.words import sequences

#: Repetitions of fewer words are left alone.
SHORTEST_RUN = 12
RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _repetitive_parts(hashes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Parts of a text outside of which no run of ``2 * size`` words or more can lie.

    In such a run, each sequence of ``size`` words comes again one period later, and these
    sequences cover the whole run.  So only words covered by sequences that come twice within
    their part are left, until nothing more goes.
    """
    shingles = sequences(hashes, size)
    part = np.zeros(len(shingles), np.int64)
    at = np.arange(len(shingles))
    while len(at):
        order = np.lexsort((shingles[at], part))
        same = (shingles[at][order][1:] == shingles[at][order][:-1]) & (part[order][1:] == part[order][:-1])
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        kept = at[twice]
        fresh = np.concatenate([[0], np.cumsum((np.diff(kept) > size) | (np.diff(part[twice]) > 0))])[: len(kept)]
        if len(kept) == len(at) and (fresh == part).all():
            firsts = np.flatnonzero(np.concatenate([[True], fresh[1:] != fresh[:-1]]))
            lasts = np.append(firsts[1:], len(kept)) - 1
            return [(int(a), int(b) + size) for a, b in zip(kept[firsts], kept[lasts]) if b + size - a >= 2 * size]
        at, part = kept, fresh
    return []


def runs_of_words(words: list[bytes], shortest: int = SHORTEST_RUN) -> np.ndarray:
    """Every run of ``shortest`` words or more: rows of start, length and period, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= shortest:
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        for first, last in _repetitive_parts(hashes, max(shortest // 2, 1)):
            numbers: dict[bytes, int] = {}
            here = runs([numbers.setdefault(word, len(numbers)) for word in words[first:last]], shortest)
            here[:, 0] += first
            found.append(here)
    return np.concatenate(found)


def collapse(words: list[bytes], found: np.ndarray) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not len(found):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, found[:, 0] + found[:, 2], 1)
    np.add.at(depth, found[:, 0] + found[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every row.

    ``runs`` lists each maximal stretch of at least ``shortest`` words that holds its smallest
    period twice or more, by start, then period.  ``collapsed`` is the text with every phrase kept
    once, its words joined by single spaces.  A null or blank text has no runs and collapses to the
    empty text; repeated rows are treated each; other columns are neither read nor returned.
    """

    def find(batch):
        counts, found, kept = [], [], []
        for text in batch.column("text").to_pylist():
            words = text.encode().split()
            found.append(runs_of_words(words, shortest))
            counts.append(len(words))
            kept.append(b" ".join(collapse(words, found[-1])).decode())
        rows = np.concatenate(found)
        fields = [pa.array(np.ascontiguousarray(column)) for column in rows.T]
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        listed = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
        return {"doc_id": batch.column("doc_id"), "n_words": counts, "runs": listed, "collapsed": kept}

    return map_batches(docs.select("doc_id", text_column()), find, RUNS_SCHEMA)
