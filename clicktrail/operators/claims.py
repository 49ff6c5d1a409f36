"""Settling which request of a batch gets a name that several requests want."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_claims(requests: DataFrame, name: str) -> DataFrame:
    """``request_id`` of the earliest request (received_at, then request_id) for each name.

    A grouped ``min`` rather than a window over each name: partial aggregation keeps
    one candidate per name and task before the shuffle, so a name wanted by a large
    share of the batch costs no more than any other.
    """
    earliest = F.min(F.struct("received_at", "request_id"))
    return requests.groupBy(name).agg(earliest.alias("_first")).select(F.col("_first.request_id").alias("request_id"))
