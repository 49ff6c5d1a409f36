"""Token counts, packing, token files and pieces against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import weakref
import zlib

import numpy as np
import pytest

from clicktrail.llm import packing, pieces, token_counts, token_files
from clicktrail.llm.near_duplicates import shingles
from clicktrail.llm.subwords import encoder, tokenizer_path

ODD = [
    None, "", " ", "a", "The cat sat on the mat.", "The cat sat on the mat.", "  two  spaces \n\n and\tlines ", "it's, we'll. ÀÉ, ß",
    "cut<|endoftext|>here <|endoftext|>", "a\x1c b !\x1cb", "日本 語。x", "x" * 5000, "\0a b\0 c", "Σ ΑΣ. İx ﬁ", "word, " * 3000,
]


@pytest.fixture()
def docs(spark):
    rows = [(i, text, "en", 7, -1) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, start int")


def library_ids(name: str) -> list[list[int]]:
    tokenizer = encoder(tokenizer_path(name))._tokenizer
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in ODD]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name):
    own = encoder(tokenizer_path(name))
    assert [np.frombuffer(own.ids(text or ""), "<u4").tolist() for text in ODD] == library_ids(name)


def test_counts(docs):
    found = token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json"), limit=100).orderBy("doc_id").collect()
    counts = [len(ids) for ids in library_ids("byte_bpe_50k.json")]
    assert [tuple(r) for r in found] == [(i, len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(ODD, counts))]


@pytest.mark.parametrize("limits", [packing.Limits(64, 3, 64), packing.Limits(64, 9, 20), packing.Limits()])
def test_packing_places_every_id_once_within_the_limits(docs, limits):
    rows = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), limits, end_id=1, prompt_tokens="n_tokens").toPandas()
    for doc, ids in enumerate(library_ids("word_bpe_49k.json")):
        own, ids = rows[rows.doc_id == doc].sort_values("start"), np.array([*ids, 1], "<u4")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
            assert piece.loss_tokens == sum(i >= 7 for i in range(piece.start, piece.start + piece.length))
    for _, sequence in rows.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= limits.tokens and len(sequence) <= limits.segments
        assert sequence.loss_tokens.sum() <= limits.loss_tokens


def test_short_documents_fill_their_sequences(spark):
    titles = spark.createDataFrame([(i, None if i % 2 else "") for i in range(1000)], "doc_id long, text string").coalesce(1)
    tokenizer = tokenizer_path("word_bpe_49k.json")
    sizes = packing.pack(titles, tokenizer).groupBy("sequence_id").count().orderBy("sequence_id").collect()
    assert [r["count"] for r in sizes] == [256, 256, 256, 232]
    sizes = packing.pack(titles, tokenizer, packing.Limits(400, 900, 400)).groupBy("sequence_id").count().orderBy("sequence_id").collect()
    assert [r["count"] for r in sizes] == [400, 400, 200]


def test_token_files_give_back_every_id_in_order(spark, docs, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs.repartition(3), tokenizer_path("byte_bpe_50k.json"), path)
    found = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    expected = [[*ids, 0] for ids in library_ids("byte_bpe_50k.json")]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, expected[:-1])]).tolist()


@pytest.mark.parametrize("ids", [[], [0], [5] * 9, [0, 2**32 - 1, 7], list(range(1000))])
def test_planes_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert token_files.from_planes(token_files.to_planes(ids), len(ids)).tolist() == ids.tolist()


def test_pieces_equal_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encode_pieces(docs, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [library.encode(text or "") for text in ODD]
    assert [r.text for r in found] == [text or "" for text in ODD]


def test_a_new_word_is_searched_by_pieces_not_by_characters():
    """Long made-up words: few places are left by way of a piece that fits nowhere."""
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encode, looked = pieces.PieceTransducer(path), []
    lengths = encode._lengths
    encode._lengths = type("Counted", (dict,), {"get": lambda self, *key: looked.append(1) or dict.get(self, *key)})(lengths)
    text = "thersting undscheinkeit ciónmente, lynthordtion%%% " * 3 + "▁ a▁▁b  c\n\nd.e-f"
    assert np.frombuffer(encode.encode(text), "<u4").tolist() == library.encode(text)
    assert len(looked) < 60


def test_empty_table(spark, docs, tmp_path):
    none = docs.limit(0)
    assert token_counts.token_counts(none, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    token_files.write_token_files(none, tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_a_worker_keeps_an_encoder_only_until_another_operator_runs():
    path = tokenizer_path("word_bpe_49k.json")
    held = weakref.ref(encoder(path))
    assert encoder(path) is held()
    assert len(shingles("one two three", 2)) == 2
    assert held() is None
