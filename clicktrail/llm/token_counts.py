"""Count the tokens of every document, to budget training and find texts beyond a context."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.batches import map_batches, read_documents, text_column
from clicktrail.llm.subwords import encoder, tokenizer_path

TOKEN_LIMIT = 1024
_GROUP_BYTES = 1 << 20


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Only lengths leave Python.  Texts are encoded in groups of about the same bytes, and
    long texts are cut where the tokenizer always cuts.  A null text counts as empty (0
    tokens); repeated rows each give a row; other columns are ignored.  Special strings
    inside a text are treated as the library treats them by default.
    """

    def count(batch):
        texts = batch.column("text").to_pylist()
        sizes = [len(text.encode()) for text in texts]
        counts, group, held = [], [], 0
        for text, size in zip(texts, sizes):
            group.append(text)
            held += size
            if held >= _GROUP_BYTES:
                counts += _lengths(tokenizer, group)
                group, held = [], 0
        counts += _lengths(tokenizer, group) if group else []
        return {"doc_id": batch.column("doc_id"), "n_bytes": sizes, "n_tokens": counts}

    counted = map_batches(docs.select("doc_id", text_column()), count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _lengths(tokenizer: str, texts: list[str]) -> list[int]:
    return [sum(map(len, pieces)) // 4 for pieces in encoder(tokenizer).pieces(texts)]


def token_counts_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the stored documents with the byte-level BPE of 50,257 ids."""
    return token_counts(read_documents(spark, folder), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
