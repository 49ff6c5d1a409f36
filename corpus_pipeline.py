"""Turn the stored documents into training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.batches import read_documents, start, stored
from clicktrail.llm.language_id import is_held_out, train_on, with_languages
from clicktrail.llm.near_duplicates import near_duplicates
from clicktrail.llm.packing import pack
from clicktrail.llm.subwords import tokenizer_path
from clicktrail.llm.text_repeats import remove_repeats

#: Passages of 50 words and more are rarely shorter than this in UTF-8.
PASSAGE_BYTES = 240


def with_own_ids(docs: DataFrame) -> DataFrame:
    """One row for each document, under an id of its own.

    Rows with the same id and text are one document.  Where texts differ under one id, one of
    them keeps it.  The others, and documents without an id, get an id below -2**62 that is
    made from their old id and text, so it is the same in every run.
    """
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    repeated = stored(repeated.select("doc_id"), "repeated-ids")
    plain = docs.where("doc_id IS NOT NULL").join(repeated, "doc_id", "left_anti")
    shared = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    # extra columns may have any name, so the owner is told by rows and not by a column beside them
    owners = shared.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("owner"))
    made = F.lit(-(2**62) - 1) - F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**62 - 1))
    is_owner = (F.col("d.doc_id") == F.col("o.doc_id")) & (F.xxhash64("d.text") == F.col("o.owner"))
    others = shared.alias("d").join(owners.alias("o"), is_owner, "left_anti")
    odd = others.unionByName(docs.where("doc_id IS NULL").dropDuplicates(["text"])).withColumn("doc_id", made)
    odd = odd.unionByName(shared.alias("d").join(owners.alias("o"), is_owner, "left_semi"))
    return plain.select(docs.columns).union(odd.select(docs.columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each document whose text has a letter, and store the language found as ``lang``.

    Ids are distinct and not null from here on.  Where no document has a language to learn
    from, all get ``und``.
    """
    start(spark)
    return with_languages(with_own_ids(docs), train_on(docs, ~is_held_out()))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    start(spark)
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that several documents share; documents with nothing left go."""
    start(spark)
    left = remove_repeats(docs, PASSAGE_BYTES, whole_characters=True).where(F.length("kept") > 0)
    left = left.select("doc_id", F.col("kept").cast("string").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return docs.drop("text", "n_chars").join(left, "doc_id").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    start(spark)
    return pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
