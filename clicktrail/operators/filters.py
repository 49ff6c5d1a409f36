"""Applying optional predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def where_all(df: DataFrame, *conds: Column | None) -> DataFrame:
    """``df`` filtered by every given predicate; ``None`` stands for an argument left out.

    Leaving the filter out, rather than adding an always-true one, keeps absent
    arguments out of the plan altogether.
    """
    for cond in conds:
        if cond is not None:
            df = df.where(cond)
    return df
