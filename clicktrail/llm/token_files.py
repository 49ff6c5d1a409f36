"""Store a corpus as token ids in compressed bit planes, and read it back.

A stored corpus is a folder of Parquet parts whose order follows ``doc_id``.  Each row is a
chunk of whole documents.  Its ids are cut into blocks of 65,536; bit p of all ids in a
block is plane p, and each plane is compressed by itself, since high bits are nearly
constant.  The row also holds the chunk's index: its documents with their lengths, and how
many ids of the part come before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import read_documents, start, text_column
from clicktrail.llm.subwords import encoder, tokenizer_path
from clicktrail.session import run_folder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
END_ID = 0
_CHUNK = (
    "part long, ids_before long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
    "planes_per_block array<int>, planes array<binary>"
)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The bit planes of unsigned 32-bit ids, lowest bit first, up to the highest bit in use."""
    used = int(ids.max()).bit_length() if len(ids) else 0
    return [np.packbits((ids >> np.uint32(p)).astype(np.uint8) & 1).tobytes() for p in range(used)]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    ids = np.zeros(count, "<u4")
    for p, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(plane, np.uint8), count=count).astype("<u4") << np.uint32(p)
    return ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` to each document and store them in ``doc_id`` order.

    ``path`` must not exist yet.  A null or empty text is stored as ``end_id`` alone, a
    null id sorts first, and repeated rows are stored each.
    """
    arrow = to_arrow_schema(StructType.fromDDL(_CHUNK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compress = encoder(tokenizer), zstandard.ZstdCompressor(level=3).compress
        end = np.array([end_id], "<u4").tobytes()
        part, before = TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def chunk() -> pa.RecordBatch:
            nonlocal before, held
            ids = np.frombuffer(b"".join(texts), "<u4")
            blocks = [to_planes(ids[i : i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            row = (
                part, before, len(ids), list(names), [len(t) // 4 for t in texts],
                [len(b) for b in blocks], [compress(plane) for b in blocks for plane in b],
            )
            before += len(ids)
            held = 0
            names.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                names.append(doc)
                texts.append(encode.ids(text) + end)
                held += len(texts[-1]) // 4
                if held >= CHUNK_IDS:
                    yield chunk()
        if names:
            yield chunk()

    ordered = docs.select("doc_id", text_column()).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, _CHUNK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                planes, blocks = iter(row["planes"]), []
                for b, used in enumerate(row["planes_per_block"]):
                    count = min(BLOCK_IDS, row["n_ids"] - b * BLOCK_IDS)
                    blocks.append(from_planes([decompress(next(planes)) for _ in range(used)], count))
                ids = np.concatenate(blocks).tobytes()
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                columns = [
                    row["doc_ids"], starts + row["ids_before"] + row["before"], row["doc_lengths"],
                    [ids[4 * a : 4 * b] for a, b in zip(starts, ends)],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    chunks = spark.read.schema(_CHUNK).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    # parts has one row for each task that wrote, so it is small whatever the corpus
    return chunks.join(F.broadcast(parts), "part").mapInArrow(run, schema)


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Store the documents' ids, read the files back and return each document's place and checksum."""
    start(spark)
    path = path or run_folder(spark, "token-files")
    write_token_files(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json", tokenizer_dir), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
