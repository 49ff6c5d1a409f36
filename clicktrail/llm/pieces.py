"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer is compiled from a byte-pair model: a normaliser that writes spaces as
``▁``, an arc for each piece, and arcs that spell characters outside the vocabulary as
bytes.  Composed with a text, it gives a lattice of pieces.  Merging by rank never joins two
neighbouring pieces exactly when merging the two alone gives them back, so an arc weighs
nothing after a piece with which it stays apart, and infinitely much after any other.
The path of least weight in the tropical semiring is then the model's own segmentation.
"""

from __future__ import annotations

import re
import zlib
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm.batches import map_batches, read_documents, text_column
from clicktrail.llm.memory import kept
from clicktrail.llm.subwords import tokenizer_path

_SPACE = "▁"
_MOST_WORDS = 1_000_000
_MOST_PAIRS = 250_000
_LETTER = re.compile("[a-zà-ÿ]")
_MARKS = "\n!\"#$%&()*+,-./:;<=>?@[]^_{|}~"
_NORMAL, _BYTE = 1, 6
_SINGLE = (1,)


class PieceTransducer:
    """Encodes and decodes texts for one SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as protocol

        model = protocol.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, trained = model.normalizer_spec, model.trainer_spec
        if trained.model_type != 2 or not trained.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("only models that keep characters and spaces as they are are supported")
        self._prefix = _SPACE if rules.add_dummy_prefix else ""
        self._pieces = [p.piece for p in model.pieces]
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self._ranks = {p.piece: -p.score for p in model.pieces if p.type == _NORMAL}
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self._values = {i: value for value, i in self._bytes.items()}
        self._lengths = self._lengths_by_start()
        self._apart: dict[tuple[str, str], bool] = {}
        self._known: dict[str, bytes] = {}
        spanned = any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in self._ids)
        self._words = re.compile("(?s).+" if spanned else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
        self._cut = re.compile(self._boundaries())

    def _lengths_by_start(self) -> dict[str, tuple[int, ...]]:
        """For the first two characters of longer pieces, the lengths of the pieces that start so, longest first."""
        found: dict[str, set[int]] = {}
        for piece in self._ids:
            if len(piece) > 1:
                found.setdefault(piece[:2], {1}).add(len(piece))
        return {start: tuple(sorted(lengths, reverse=True)) for start, lengths in found.items()}

    def _boundaries(self) -> str:
        """Places inside a word that no piece spans, so that both sides are encoded by themselves."""
        after_letter = {piece[i + 1] for piece in self._ids for i in range(len(piece) - 1) if _LETTER.match(piece[i])}
        free = "".join(mark for mark in _MARKS if mark not in after_letter)
        return f"(?<={_LETTER.pattern})(?=[{re.escape(free)}])" if free else r"(?!)"

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self._known) > _MOST_WORDS:
            self._known.clear()
        known, words = self._known, self._words.findall(self._prefix + text.replace(" ", _SPACE))
        for word in set(words).difference(known):
            parts = self._cut.split(word)
            for part in set(parts).difference(known):
                known[part] = array("I", self._shortest(part)).tobytes()
            if len(parts) > 1:
                known[word] = b"".join(map(known.__getitem__, parts))
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        found = bytearray()
        for i in np.frombuffer(ids, "<u4").tolist():
            found += bytes([self._values[i]]) if i in self._values else self._pieces[i].encode()
        text = found.decode("utf-8", "replace")
        return text.removeprefix(self._prefix).replace(_SPACE, " ")

    def _shortest(self, part: str) -> list[int]:
        """Ids on the path without weight, found by taking the longest piece that fits and going back where none does.

        One such path leads to each place, so a place that it cannot leave is never tried again.
        """
        ids, lengths, known = self._ids, self._lengths, self._apart
        path, begin, left = [], 0, set()
        while begin < len(part):
            for length in lengths.get(part[begin : begin + 2], _SINGLE):
                piece, end = part[begin : begin + length], begin + length
                if length > 1 and piece not in ids or end in left or end > len(part):
                    continue
                pair = (path[-1], piece) if path else None
                if not pair or (known[pair] if pair in known else self._stay_apart(*pair)):
                    path.append(piece)
                    begin = end
                    break
            else:
                left.add(begin)
                begin -= len(path.pop())
        return [i for piece in path for i in self._arc(piece)]

    def _arc(self, piece: str) -> list[int]:
        return [self._ids[piece]] if piece in self._ids else [self._bytes[b] for b in piece.encode()]

    def _stay_apart(self, left: str, right: str) -> bool:
        key = (left, right)
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) > _MOST_PAIRS:
                self._apart.clear()
            known = self._apart[key] = self._merged(left + right) == [left, right]
        return known

    def _merged(self, text: str) -> list[str]:
        """Merge neighbours in order of rank, the leftmost first."""
        parts, ranks = list(text), self._ranks
        while len(parts) > 1:
            rank, at = min((ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


def transducer(path: str) -> PieceTransducer:
    """The worker's transducer for ``path``, compiled once for all tasks that follow each other."""
    return kept(path, lambda: PieceTransducer(path))


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, text``: each whole text's ids (little-endian unsigned 32-bit) and their decoding.

    A null or empty text has no ids.  Decoding gives the text back, but for the character
    ``▁``, which the model reads as a space.
    """

    def run(batch):
        found = [transducer(model).encode(text) for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "ids": found, "text": [transducer(model).decode(ids) for ids in found]}

    return map_batches(docs.select("doc_id", text_column()), run, "doc_id long, ids binary, text string")


def piece_round_trips(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_pieces, ids_crc32, round_trip`` of each whole text: a summary without ids and texts."""

    def run(batch):
        texts = batch.column("text").to_pylist()
        found = [transducer(model).encode(text) for text in texts]
        return {
            "doc_id": batch.column("doc_id"),
            "n_pieces": [len(ids) // 4 for ids in found],
            "ids_crc32": [zlib.crc32(ids) for ids in found],
            "round_trip": [transducer(model).decode(ids) == text for ids, text in zip(found, texts)],
        }

    return map_batches(docs.select("doc_id", text_column()), run, "doc_id long, n_pieces long, ids_crc32 long, round_trip boolean")


def piece_round_trips_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the stored documents with the byte-pair model of 32,000 pieces."""
    return piece_round_trips(read_documents(spark, folder), tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
