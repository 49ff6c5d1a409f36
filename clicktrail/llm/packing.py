"""Pack tokenized documents into training sequences under several limits at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import read_documents, text_column
from clicktrail.llm.subwords import encoder, tokenizer_path

END_ID = 1
_POOL = 128
_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of documents, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    doc: int | None
    ids: bytes
    start: int
    length: int
    unlossy: int  # leading ids of the document that bear no loss

    def loss(self, length: int | None = None) -> int:
        length = self.length if length is None else length
        return length - min(length, max(0, self.unlossy - self.start))


def fill(pool: list[Piece], limits: Limits) -> list[Piece]:
    """Take one sequence's pieces out of ``pool``.

    The next piece is the one whose needs, relative to the limits, have the largest dot
    product with what is left, among those that fit whole.  When none fits, the best
    remaining piece is cut to fill the gap and its rest goes back to the pool.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    needs = np.array([(p.length, 1, p.loss()) for p in pool], float) / most
    free, left, taken, chosen = np.ones(3), np.ones(len(pool), bool), [], []
    while free[0] > 1e-12 and free[1] > 1e-12 and left.any():
        fits = left & (needs <= free + 1e-12).all(axis=1)
        if not fits.any():
            break
        best = int(np.argmax(np.where(fits, needs @ free, -1.0)))
        left[best] = False
        free = free - needs[best]
        chosen.append(best)
    taken = [pool[i] for i in chosen]
    room = limits.tokens - sum(p.length for p in taken)
    loss = limits.loss_tokens - sum(p.loss() for p in taken)
    rest = [p for p, keep in zip(pool, left) if keep]
    if room and len(taken) < limits.segments and rest:
        last = max(range(len(rest)), key=lambda i: rest[i].length)
        piece = rest[last]
        free_head = max(0, piece.unlossy - piece.start)
        cut = min(room, piece.length, free_head + loss)
        if cut:
            taken.append(Piece(piece.doc, piece.ids, piece.start, cut, piece.unlossy))
            rest[last] = Piece(piece.doc, piece.ids, piece.start + cut, piece.length - cut, piece.unlossy)
    pool[:] = [p for p in rest if p.length]
    return taken


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID, prompt_tokens: str | None = None) -> DataFrame:
    """Cut and place every document's ids; one row per piece.

    ``start`` and ``length`` say which of the document's ids the piece holds, ``sequence_id``
    and ``offset`` where it lies.  Each document ends with ``end_id``, so a null or empty
    text still gives one id.  ``prompt_tokens`` names a column with the number of leading
    ids that bear no loss (null: 0), as in instruction data; without it all bear loss.
    Every task packs its own rows.  It closes a sequence once 128 documents are open that can
    reach one of the limits together, so only its last sequence may reach none.  Other
    columns are ignored, repeated rows are packed each, and an empty table gives no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    arrow = to_arrow_schema(StructType.fromDDL(_SCHEMA))
    unlossy = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0).cast("long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        pool: list[Piece] = []
        rows: list[tuple] = []
        tokens = loss = 0  # in the pool

        def close() -> None:
            nonlocal sequence, tokens, loss
            offset = 0
            for p in fill(pool, limits):
                ids = memoryview(p.ids)[4 * p.start : 4 * (p.start + p.length)]
                rows.append((p.doc, p.start, p.length, zlib.crc32(ids), len(p.ids) // 4, sequence, offset, p.loss()))
                offset += p.length
                loss -= p.loss()
            tokens -= offset
            sequence += 1

        def flush() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)
            rows.clear()
            return done

        for batch in batches:
            for doc, text, lead in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lead"))):
                ids = encode.ids(text) + end
                pool.append(Piece(doc, ids, 0, len(ids) // 4, lead))
                tokens += pool[-1].length
                loss += pool[-1].loss()
                while len(pool) >= _POOL and (
                    tokens >= limits.tokens or len(pool) >= limits.segments or loss >= limits.loss_tokens
                ):
                    close()
            if rows:
                yield flush()
        while pool:
            close()
            if len(rows) >= 10_000:
                yield flush()
        if rows:
            yield flush()

    return docs.select("doc_id", text_column(), unlossy.alias("lead")).mapInArrow(run, _SCHEMA)


def pack_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the stored documents into sequences of 2048 tokens."""
    return pack(read_documents(spark, folder), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
