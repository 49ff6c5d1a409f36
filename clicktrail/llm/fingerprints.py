"""Fingerprint documents by the words that follow common words, and compare fingerprints.

Headlines, menus and lists hold few articles and prepositions, so signatures anchored at
those words describe the running text of a page.  A signature is a common word with the
next two words that are not common; a fingerprint is the set of a text's signatures.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import read_documents, text_column
from clicktrail.llm.words import WordHashes, joined, sequences

#: Very common words of English, French, German and Spanish that carry no topic.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux ce de des du en est et la le les ou par pas pour que qui sur un une "
    "auf das dem den der die ein eine im ist mit nicht sich und von zu "
    "con del el las los no por se su y"
).split()
CHAIN = 2
_WORD = re.compile(r"\w+")
_HASHES = WordHashes()
_ANCHORS = np.array(sorted({_HASHES[w.encode()] for w in COMMON_WORDS}), np.uint64)


def signatures(text: str) -> np.ndarray:
    """The sorted distinct 32-bit signatures of ``text``.

    A text without a complete chain is described by its neighbouring words instead, a text
    without any word by itself; the empty text has no signature.
    """
    words = _WORD.findall(text.lower())
    if not words:
        return np.array([_HASHES[text.encode()] >> 32] if text else [], np.uint32)
    hashes = _HASHES.of([w.encode() for w in words])
    common = np.isin(hashes, _ANCHORS)
    anchors, content = np.flatnonzero(common), np.flatnonzero(~common)
    following = np.searchsorted(content, anchors)
    whole = following + CHAIN <= len(content)
    anchors, following = anchors[whole], following[whole]
    if not len(anchors):
        chains = sequences(hashes, min(CHAIN, len(hashes)))
    else:
        chains = joined(hashes[anchors], *(hashes[content[following + i]] for i in range(CHAIN)))
    return np.unique((chains >> np.uint64(32)).astype(np.uint32))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 if their sizes alone rule out ``least``."""
    if not len(a) and not len(b):
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_string(found: np.ndarray) -> str:
    return found.astype(">u4").tobytes().hex()


def in_order_with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Split ``docs`` into ranges of ``doc_id``, each sorted and followed by the next range's first row.

    The added column ``next_range`` is true on that row.  The last range is followed by the
    first row of all.  Range limits are ids of the table, at most ``parts`` of them.
    """
    shares = [i / parts for i in range(parts)]
    limits = docs.agg(F.percentile_approx("doc_id", shares, 100 * parts), F.min("doc_id")).first()
    limits = np.unique(np.array([*(limits[0] or []), *([limits[1]] if limits[1] is not None else [])], np.int64))

    @F.pandas_udf("array<int>")
    def ranges(ids):
        import pandas as pd

        at = np.maximum(np.searchsorted(limits, ids.fillna(-(2**63)).to_numpy(np.int64), "right") - 1, 0)
        first = np.isin(ids.fillna(-(2**63)).to_numpy(np.int64), limits)
        return pd.Series([[r, (r - 1) % len(limits)] if f else [r] for r, f in zip(at.tolist(), first.tolist())])

    placed = docs.withColumn("places", ranges("doc_id")).select("*", F.posexplode("places").alias("copy", "range"))
    placed = placed.select(*docs.columns, "range", (F.col("copy") == 1).alias("next_range"))
    return placed.repartitionById(max(1, len(limits)), F.col("range")).sortWithinPartitions("next_range", "doc_id", "text")


def fingerprint_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint each text and a copy whose last quarter comes from the next document.

    ``near_edited`` and ``near_next`` are the likeness of a text's fingerprint to that copy's
    and to the next document's, which show how well fingerprints find edited copies and tell
    other texts apart.  A null text counts as empty, and two empty texts are alike (1.0).  The
    next document is the one with the next higher ``doc_id``; the last is followed by the first.
    Rows that repeat an id follow one another by text.  Other columns are ignored.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous, ended = None, False
        for batch in batches:
            rows = []
            for doc, text, borrowed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "next_range"))):
                if ended:
                    break
                ended = borrowed
                own = signatures(text)
                if previous is not None:
                    rows.append(_compared(*previous, text, own))
                previous = (doc, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    return in_order_with_next(docs.select("doc_id", text_column()), parts).mapInArrow(run, schema)


def _compared(doc, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    changed = len(text) // 4
    edited = text[: len(text) - changed] + following[:changed]
    other = signatures(edited)
    return (
        doc, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_string(own), as_string(other),
        likeness(own, other), likeness(own, next_own),
    )


def fingerprint_edits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the stored documents and of their edited copies."""
    docs = read_documents(spark, folder)
    return fingerprint_edits(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))
