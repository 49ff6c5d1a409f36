"""Exact token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once.

Both supported splitting rules (byte-level BPE, and lower-cased BPE with word ends) never
join a space to the non-space character before it, nor a letter to a following comma or
full stop.  A text is therefore cut at those places, each distinct piece is encoded once
by the library, and the ids of the text are the pieces' ids in a row.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable

from clicktrail.llm.memory import kept

_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_INNER = re.compile(rf"(?<=\S)(?=[ \t\r\n])|(?<=[{_LETTER}])(?=[,.])")
_MOST_CHARS = 16_000_000  # about 400,000 words
_PIECE_CHARS = 30  # what remembering a piece costs beside its characters
_PLAIN = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)").fullmatch
_BATCH_CHARS = 1 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """``name`` in ``folder``, which defaults to the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, with a bounded memory of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._spell = _byte_letters()
        self._lower = self._tokenizer.normalizer is not None  # then spaces are dropped, too
        self._known: dict[str, bytes] = {}
        self._held = 0

    def ids(self, text: str) -> bytes:
        return b"".join(self.pieces([text])[0])

    def count(self, text: str) -> int:
        return sum(map(len, self.pieces([text])[0])) // 4

    def pieces(self, texts: list[str]) -> list[list[bytes]]:
        """For each text, the ids of its pieces."""
        cut = [_cut(text) for text in texts]
        missing = set().union(*cut).difference(self._known)
        self._held += sum(map(len, missing)) + _PIECE_CHARS * len(missing)
        if self._held > _MOST_CHARS:
            self._known.clear()
            self._held, missing = 0, set().union(*cut)
        self._learn(missing)
        known = self._known.__getitem__
        return [list(map(known, pieces)) for pieces in cut]

    def _word(self, space: str, letters: str) -> bytes:
        """The ids of a word of Latin letters, which is never split or changed but for its case."""
        word = letters.lower() if self._lower else space + letters
        if not (word.isascii() and word.isalpha()):
            word = word.encode().decode("latin-1").translate(self._spell)
        return array("I", [token.id for token in self._tokenizer.model.tokenize(word)]).tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        parts = {piece: _INNER.split(piece) for piece in self._without_words(pieces)}
        new = {part for several in parts.values() for part in several}.difference(self._known)
        for batch in _by_size(self._without_words(new)):
            for part, found in zip(batch, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                self._known[part] = array("I", found.ids).tobytes()
        for piece, several in parts.items():
            if len(several) > 1:
                self._known[piece] = b"".join([self._known[part] for part in several])

    def _without_words(self, pieces: Iterable[str]) -> list[str]:
        """Learn the plain words among ``pieces`` and return the others."""
        others = []
        for piece in pieces:
            plain = _PLAIN(piece)
            if plain:
                self._known[piece] = self._word(*plain.groups())
            else:
                others.append(piece)
        return others


def _cut(text: str) -> list[str]:
    """Pieces that begin with a space, but for the first."""
    if _SPACE_AFTER_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _BEFORE_SPACE.split(text)


def _by_size(parts: list[str]):
    """Batches of about the same number of characters."""
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += len(part) + 8
        if size >= _BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _byte_letters() -> dict[int, str]:
    """How byte-level models spell bytes: printable Latin-1 as itself, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b if b in printable else 256 + others.index(b)) for b in range(256)}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``, loaded once for all tasks that follow each other."""
    return kept(path, lambda: WordEncoder(path))
