"""Name the language of each document with a small convolutional network over bytes."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.batches import map_batches, read_documents, text_column
from clicktrail.llm.memory import forget

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
SAMPLE_ROWS = 6000
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_BLOCK = 256


@dataclass
class ByteNetwork:
    """An embedding of bytes, filters of several widths, the largest response of each, and a softmax."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of every filter in each window, and where it lies."""
        embedded = self.weights["bytes"][windows]
        best, places = [], []
        for width in WIDTHS:
            found = _runs(embedded, width) @ self.weights[f"filter{width}"]
            places.append(found.argmax(axis=1) if self.weights.get("training") is not None else None)
            best.append(found.max(axis=1))
        return np.concatenate(best, axis=1) + self.weights["bias"], places

    def logits(self, windows: np.ndarray) -> np.ndarray:
        found = [
            np.maximum(self.responses(windows[i : i + _BLOCK])[0], 0) @ self.weights["out"] + self.weights["out_bias"]
            for i in range(0, len(windows), _BLOCK)
        ]
        return np.concatenate(found)

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each whole text and the probability given to it."""
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        cut = [_windows(text.encode()) for text in texts]
        firsts = np.cumsum([0, *(len(c) for c in cut[:-1])])
        sums = np.add.reduceat(_log_softmax(self.logits(np.concatenate(cut))), firsts, axis=0)
        chances = np.exp(_log_softmax(sums / np.array([[len(c)] for c in cut])))
        best = chances.argmax(axis=1)
        letters = [bool(_LETTER.search(text)) for text in texts]
        return (
            [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)],
            [float(c[b]) if ok else 0.0 for c, b, ok in zip(chances, best, letters)],
        )


def _runs(embedded: np.ndarray, width: int) -> np.ndarray:
    """Every run of ``width`` embedded bytes as one row."""
    n, length, size = embedded.shape
    a, b, c = embedded.strides
    view = np.lib.stride_tricks.as_strided(embedded, (n, length - width + 1, width * size), (a, b, c))
    return np.ascontiguousarray(view)


def _windows(text: bytes) -> np.ndarray:
    """The whole text in windows of fixed length; the last one ends with the text."""
    if len(text) <= WINDOW:
        return np.frombuffer(text.ljust(WINDOW, b"\0"), np.uint8)[None]
    data = np.frombuffer(text, np.uint8)
    whole = data[: len(data) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return whole if len(data) % WINDOW == 0 else np.concatenate([whole, data[None, -WINDOW:]])


def _log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def train(texts: list[str], languages: list[str], epochs: int = 8, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled texts by Adam on the cross-entropy of single windows.

    Without any text it knows no language, and calls everything ``und``.
    """
    names = sorted(set(languages))
    if not names:
        return ByteNetwork([], {})
    random = np.random.default_rng(seed)
    cut = [_windows(text.encode()) for text in texts]
    windows = np.concatenate(cut)
    target = np.repeat([names.index(x) for x in languages], [len(c) for c in cut])
    total = FILTERS * len(WIDTHS)
    weights = {"bytes": random.normal(0, 0.5, (256, EMBEDDING)), "bias": np.zeros(total), "out_bias": np.zeros(len(names))}
    weights["out"] = random.normal(0, total**-0.5, (total, len(names)))
    for width in WIDTHS:
        weights[f"filter{width}"] = random.normal(0, (width * EMBEDDING) ** -0.5, (width * EMBEDDING, FILTERS))
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    network, step = ByteNetwork(names, weights | {"training": np.ones(1)}), 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for i in range(0, len(order), 64):
            step += 1
            chosen = order[i : i + 64]
            for name, slope in _slopes(network, windows[chosen], target[chosen]).items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                rate = 0.004 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                network.weights[name] -= (rate * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    del network.weights["training"]
    return network


def _slopes(network: ByteNetwork, windows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """The gradient of the mean loss; each filter learns only where its response was largest."""
    weights, rows = network.weights, np.arange(len(windows))
    raw, places = network.responses(windows)
    active = np.maximum(raw, 0)
    wrong = np.exp(_log_softmax(active @ weights["out"] + weights["out_bias"]))
    wrong[rows, target] -= 1
    wrong /= len(windows)
    back = (wrong @ weights["out"].T) * (raw > 0)
    slopes = {"out": active.T @ wrong, "out_bias": wrong.sum(axis=0), "bias": back.sum(axis=0), "bytes": np.zeros_like(weights["bytes"])}
    for i, (width, place) in enumerate(zip(WIDTHS, places)):
        own = back[:, i * FILTERS : (i + 1) * FILTERS]
        seen = windows[rows[:, None, None], place[:, :, None] + np.arange(width)]  # window, filter, byte of the run
        embedded = weights["bytes"][seen].reshape(len(windows), FILTERS, -1)
        slopes[f"filter{width}"] = np.einsum("nf,nfk->kf", own, embedded)
        into = (own[:, :, None] * weights[f"filter{width}"].T[None]).reshape(-1, EMBEDDING)
        np.add.at(slopes["bytes"], seen.reshape(-1), into)
    return slopes


def train_on(docs: DataFrame, usable: Column, rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Learn from at most ``rows`` documents with a language, each by one passage of up to 300 characters.

    The sample is chosen by a hash of ``doc_id``, and so is the passage.  Only hashes below a limit
    are looked at, set so that a little more than the sample is left: however many tasks there are,
    they send no more than that to the driver.
    """
    chance = F.xxhash64("doc_id")
    place = F.pmod(chance, F.greatest(F.length("text") - 300, F.lit(1))).cast("int") + 1
    known = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
    limit = int(2**64 * min(1.0, 1.2 * rows / max(known.count(), 1))) - 2**63
    known = known.where(chance <= min(limit, 2**63 - 1))
    sample = known.select("doc_id", chance.alias("chance"), F.substring("text", place, F.lit(300)).alias("text"), "lang")
    sample = sample.orderBy("chance", "doc_id").limit(rows).collect()
    return train([r.text for r in sample], [r.lang for r in sample])


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from the whole text alone.

    A text that is null or has no letter gets ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand weights

    def predict(batch):
        forget()
        found, scores = [], []
        texts = batch.column("text").to_pylist()
        for i in range(0, len(texts), 64):
            a, b = sent.value.predict(texts[i : i + 64])
            found, scores = found + a, scores + b
        return {"doc_id": batch.column("doc_id"), "lang_pred": found, "score": scores}

    return map_batches(docs.select("doc_id", text_column()), predict, "doc_id long, lang_pred string, score double")


def with_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The rows whose text has a letter, with the language found as ``lang`` and all other columns as they are.

    A network that knows no language calls them ``und``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand weights

    def name(batch):
        forget()
        batch = batch.filter(pa.array([bool(_LETTER.search(text or "")) for text in batch.column("text").to_pylist()]))
        texts, found = batch.column("text").to_pylist(), []
        for i in range(0, len(texts), 64):
            found += sent.value.predict(texts[i : i + 64])[0]
        return {column: batch.column(column) for column in batch.schema.names} | {"lang": found}

    return map_batches(docs, name, docs.schema.toDDL())


def is_held_out() -> Column:
    """One document in four, by the CRC-32 of its id, is kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the stored documents, learned from those that are not held out."""
    docs = read_documents(spark, folder)
    found = predict_languages(docs, train_on(docs, ~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
