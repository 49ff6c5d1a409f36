"""Remove long passages that occur more than once anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import read_documents, stored, text_column, whole_groups
from clicktrail.llm.memory import forget
from clicktrail.llm.repeats import Segments, Suffixes, segments
from clicktrail.llm.words import joined, mixed

LENGTH = 400
SORTED_TOGETHER = 500
_PART_BYTES = 1 << 19
_ROWS = 1000


def _map(df: DataFrame, function, schema: str) -> DataFrame:
    """Map batches to columns given in the order of ``schema``; ``function`` yields any number of column lists."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def _segments(docs: DataFrame, length: int) -> DataFrame:
    names = list(Segments.__dataclass_fields__)

    def run(batches):
        for batch in batches:
            found, ids = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = segments(np.frombuffer(text.encode(), np.uint8), length)
                if own:
                    found.append(own)
                    ids.append(np.full(len(own.first), doc, np.int64))
            if found:
                columns = [np.concatenate([getattr(f, name) for f in found]) for name in names]
                yield [np.concatenate(ids), *(c.view(np.int64) for c in columns)]

    return _map(docs, run, "doc_id long, anchor long, content long, first long, count long, place long")


_WITH_BYTES = "anchor long, content long, count long, place long, copies long, bytes binary"


def _with_bytes(kinds: DataFrame, docs: DataFrame, length: int, function=None, schema: str = _WITH_BYTES) -> DataFrame:
    """``anchor, content, count, place, copies, bytes``: the segments' text, read from one document each.

    A ``function`` maps these rows further in the same Python worker; a map of its own would need a second one.
    """
    fields = ("anchor", "content", "count", "place", "copies", "first")
    wanted = kinds.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("wanted"), F.count("*").alias("segments"))
    wanted = stored(wanted, "repeats").where("segments > 0")

    arrow = to_arrow_schema(StructType.fromDDL(_WITH_BYTES))

    def read(batches):
        for batch in batches:
            for text, wanted in zip(batch.column("text"), batch.column("wanted")):
                data, rows = text.as_py().encode(), wanted.as_py()
                columns = [[row[name] for row in rows] for name in fields[:-1]]
                yield [*columns, [data[r["first"] : r["first"] + r["count"] + length - 1] for r in rows]]

    def run(batches):
        found = (pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow) for columns in read(batches))
        return function(found)

    return _map(docs.join(wanted, "doc_id").select("text", "wanted"), run if function else read, schema)


def _windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window of the segments: its segment, its place there, its place in all bytes, its distance to the anchor."""
    count, place = table.column("count").to_numpy(), table.column("place").to_numpy()
    sizes = np.array([len(b) for b in table.column("bytes").to_pylist()])
    segment = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    return segment, within, (np.cumsum(sizes) - sizes)[segment] + within, place[segment] - within


def _sorted_repeats(kinds: DataFrame, length: int) -> DataFrame:
    """``anchor, content, begin, end``: repeated windows, by sorting the suffixes of segments with equal anchors."""

    def run(batches):
        for table, limits in whole_groups(batches, "anchor"):
            sizes, begin = np.cumsum([0, *(len(b) for b in table.column("bytes").to_pylist())]), 0
            for i in range(1, len(limits)):
                if i + 1 == len(limits) or sizes[limits[i + 1]] - sizes[limits[begin]] > _PART_BYTES:
                    yield from _repeats(table.slice(limits[begin], limits[i] - limits[begin]), length)
                    begin = i

    by_anchor = kinds.repartition("anchor").sortWithinPartitions("anchor")
    return _map(by_anchor, run, "anchor long, content long, begin long, end long")


def _repeats(table: pa.Table, length: int) -> Iterator[list]:
    anchor, content = table.column("anchor").to_numpy(), table.column("content").to_numpy()
    segment, within, at, distance = _windows(table)
    same = np.cumsum(np.concatenate([[0], anchor[1:] != anchor[:-1]]))[segment] * length + distance
    order = np.argsort(same, kind="stable")
    same = same[order]
    alone = np.concatenate([[True], same[1:] != same[:-1]]) & np.concatenate([same[1:] != same[:-1], [True]])
    order, same = order[~alone], same[~alone]
    found = Suffixes(b"".join(table.column("bytes").to_pylist()), length).repeated(at[order], same)
    hits = np.sort(order[found])
    if len(hits):
        fresh = np.concatenate([[True], (hits[1:] != hits[:-1] + 1) | (segment[hits[1:]] != segment[hits[:-1]])])
        firsts, lasts = hits[fresh], hits[np.append(fresh[1:], True)]
        owner = segment[firsts]
        yield [anchor[owner], content[owner], within[firsts], within[lasts] + 1]


def _counted_repeats(kinds: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many different segments for one task: windows are counted by their hashes."""

    def run(batches):
        parts = (batch.slice(i, _ROWS) for batch in batches for i in range(0, batch.num_rows, _ROWS))
        for part in parts:
            table = pa.Table.from_batches([part])
            segment, within, at, distance = _windows(table)
            prefix = Suffixes(b"".join(table.column("bytes").to_pylist()), length)
            anchor = table.column("anchor").to_numpy()[segment]
            window = joined(anchor.view(np.uint64), mixed(distance.astype(np.uint64)), prefix.hashes(at))
            yield [window.view(np.int64), anchor, table.column("content").to_numpy()[segment], within]

    windows = stored(_with_bytes(kinds, docs, length, run, "window long, anchor long, content long, begin long"), "repeats")
    common = stored(windows.groupBy("window").count().where("count > 1").select("window"), "repeats")
    return windows.join(common, "window").select("anchor", "content", "begin", (F.col("begin") + 1).alias("end"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns ``doc_id, n_bytes, spans, kept`` for each document: its size in UTF-8, the removed
    runs as ``start`` and ``end`` in bytes, and the bytes that are left.  Matches may overlap and
    lie in one document, but never run across two; all are judged on the texts as given, so every
    copy of a passage goes.  A null text counts as empty, and a text shorter than ``length`` stays
    whole.  A row stored twice is a copy of itself.  A text without an id stays whole and is not
    searched.  Different texts need different ids; other columns are ignored.  A removed run may begin
    or end inside a character; with ``whole_characters`` its remaining bytes are left out of ``kept``.
    """
    if length < 30:
        raise ValueError("length must be at least 30 bytes")
    docs = docs.select("doc_id", text_column())
    every = stored(_segments(docs.where("doc_id is not null"), length), "repeats")
    common = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"), "repeats")
    held = stored(every.join(common, "anchor"), "repeats")
    kinds = held.groupBy("anchor", "content", "count", "place").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("source")
    )
    kinds = stored(kinds.select("anchor", "content", "count", "place", "copies", "source.*"), "repeats")
    # an anchor whose segments are all equal needs no sorting, nor one whose segments all have copies
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"))
    several = stored(several.where("kinds > 1 and fewest = 1").select("anchor", "kinds"), "repeats")
    open_kinds = kinds.join(several, "anchor")
    few = _with_bytes(open_kinds.where(F.col("kinds") <= SORTED_TOGETHER), docs, length)
    found = kinds.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("begin"), F.col("count").alias("end"))
    found = found.union(_sorted_repeats(few, length))
    if not several.where(F.col("kinds") > SORTED_TOGETHER).isEmpty():
        found = found.union(_counted_repeats(open_kinds.where(F.col("kinds") > SORTED_TOGETHER), docs, length))
    found = stored(found, "repeats")
    places = held.join(found, ["anchor", "content"]).select(
        "doc_id", (F.col("first") + F.col("begin")).alias("start"), (F.col("first") + F.col("end") + length - 1).alias("end")
    )
    runs = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    cut = partial(_cut, whole_characters=whole_characters)
    return _map(docs.join(runs, "doc_id", "left"), cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[list]:
    for batch in batches:
        rows = []
        for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
            data, spans, kept, end = text.encode(), [], [], 0
            for run in sorted(runs or (), key=lambda r: r["start"]):
                if spans and run["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], run["end"])
                else:
                    spans.append(dict(run))
            for span in spans:
                kept.append(data[end : span["start"]])
                end = span["end"]
            left = b"".join([*kept, data[end:]])
            rows.append((doc, len(data), spans, left.decode("utf-8", "ignore").encode() if whole_characters else left))
        if rows:
            yield list(zip(*rows))


def remove_repeats_job(spark: SparkSession, folder: str, length: int = LENGTH) -> DataFrame:
    """What removing repeated passages leaves of each stored document, as sizes and a checksum."""
    found = remove_repeats(read_documents(spark, folder), length)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
