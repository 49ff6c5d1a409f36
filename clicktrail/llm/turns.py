"""Put the turns of conversations in order, however long one conversation is.

Turns are sorted across all tasks, so one conversation may lie in many of them.  What a task needs
to know of the tasks before it is the end of the last conversation there: one small row for each
task, gathered between two passes over the sorted turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.session import checkpoint_root

#: Prefixes are named by a polynomial over the hashes of their turns, modulo this prime.
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F % _PRIME
NAME_BYTES = 16
NO_TURNS = bytes(NAME_BYTES)


class Reached(NamedTuple):
    """The conversation that a task's turns end in, and how far it has come."""

    conv_id: int | None = None
    place: int = 0
    name: int = 0

    def then(self, conv_id: int, turn: bytes) -> Reached:
        place, name = (self.place, self.name) if conv_id == self.conv_id else (0, 0)
        return Reached(conv_id, place + 1, (name * _BASE + int.from_bytes(turn) + 1) % _PRIME)


def in_order(conversations: DataFrame, turn: Column) -> DataFrame:
    """The rows with ``place`` (from 1) in their conversation, and names of what they lead up to.

    Turns are ordered by ``turn``, null first; equal ones by the hash ``turn`` of what they say.
    ``prefix`` names the sequence of turns up to and with this one, ``before`` that without it:
    equal sequences have equal names, also in different conversations, and different ones have
    different names but for a chance of about n**2 / 2**127.  ``last`` marks a conversation's last
    turn.  Rows without a ``conv_id`` belong to no conversation and go.
    """
    checkpoint_root(conversations.sparkSession)
    rows = conversations.where("conv_id IS NOT NULL").withColumn("said", turn)
    rows = rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "said").withColumn("task", F.spark_partition_id())
    rows = rows.checkpoint()
    ends = {end.task: end for end in _ends(rows)}
    found, following, reached = {}, {}, Reached()
    for before, task in zip([None, *sorted(ends)], sorted(ends)):
        end = ends[task]
        found[task], following[before] = reached, end.first
        place, name = end.place, int.from_bytes(end.name)
        if reached.conv_id == end.first == end.last:  # one conversation holds all of the task
            name = (reached.name * pow(_BASE, place, _PRIME) + name) % _PRIME
            place += reached.place
        reached = Reached(end.last, place, name)
    return _named(rows, found, following)


def _ends(rows: DataFrame) -> list:
    schema = "task int, first long, last long, place long, name binary"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached, first, task = Reached(), None, None
        for batch in batches:
            if batch.num_rows:
                task = batch.column("task")[0].as_py()
                for conv_id, said in zip(batch.column("conv_id").to_pylist(), batch.column("said").to_pylist()):
                    first = conv_id if first is None else first
                    reached = reached.then(conv_id, said)
        if task is not None:
            row = {"task": task, "first": first, "last": reached.conv_id, "place": reached.place, "name": reached.name.to_bytes(NAME_BYTES)}
            yield pa.RecordBatch.from_pylist([row], schema=arrow)

    return rows.select("task", "conv_id", "said").mapInArrow(run, schema).collect()


def _named(rows: DataFrame, reached: dict[int, Reached], following: dict[int, int]) -> DataFrame:
    kept = [f for f in rows.schema if f.name not in ("task", "said")]
    schema = StructType(list(kept)).add("place", "long").add("before", "binary").add("prefix", "binary").add("last", "boolean")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            task = batch.column("task")[0].as_py()
            now = reached[task] if now is None else now
            ids = batch.column("conv_id").to_pylist()
            if held is not None:
                yield done(*held, ids[0])
            places, before, names = [], [], []
            for conv_id, said in zip(ids, batch.column("said").to_pylist()):
                before.append(now.name.to_bytes(NAME_BYTES) if conv_id == now.conv_id else NO_TURNS)
                now = now.then(conv_id, said)
                places.append(now.place)
                names.append(now.name.to_bytes(NAME_BYTES))
            held = batch, ids, places, before, names
        if held is not None:
            yield done(*held, following.get(task))

    def done(batch, ids, places, before, names, next_id) -> pa.RecordBatch:
        last = [a != b for a, b in zip(ids, [*ids[1:], next_id])]
        columns = [batch.column(f.name) for f in kept]
        more = [pa.array(places, pa.int64()), pa.array(before, pa.binary()), pa.array(names, pa.binary()), pa.array(last)]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns + more, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema)
