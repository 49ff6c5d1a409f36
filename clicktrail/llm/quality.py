"""Score texts by quality, learning from trusted texts and unlabelled ones alone.

Known good texts are easy to name, while a fair sample of bad ones is not.  So the classifier
is fitted to positive and unlabelled texts: the risk over bad texts is the risk over unlabelled
ones less the share that good texts have in it, and is never let fall below zero (non-negative
unbiased risk).  The share of good texts among all, the class prior, is estimated from the
same two samples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.batches import map_batches, read_documents, text_column

#: About as many texts of each kind are learned from; their features, not the texts, reach the driver.
POSITIVE_ROWS = 4000
UNLABELLED_ROWS = 8000
HIDDEN = 12
_CHANCES = 1 << 40
_PART = 1 << 20
_KINDS = 7


def _kinds_of_bytes() -> np.ndarray:
    """The kind of each byte: letter, capital, digit, blank, line end, punctuation of prose, other sign."""
    kinds = np.full(256, 6, np.uint8)
    kinds[0x80:] = 0
    for kind, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"()-"]):
        kinds[list(members)] = kind
    return kinds


_OF_BYTE = _kinds_of_bytes()
FEATURES = _KINDS * _KINDS + 4


def features(text: str) -> np.ndarray:
    """What the classifier sees of a whole text: how kinds of characters follow each other, and its words.

    Every feature but the length is a share, so that it means the same in short and long texts.
    """
    data = text.encode()
    kinds = _OF_BYTE[np.frombuffer(data, np.uint8)]
    pairs = np.zeros(_KINDS * _KINDS)
    for i in range(0, len(kinds) - 1, _PART):
        part = kinds[i : i + _PART + 1]
        pairs += np.bincount(part[:-1] * np.uint8(_KINDS) + part[1:], minlength=len(pairs))
    words = data.split()
    count = max(len(words), 1)
    again = sum(map(bytes.__eq__, words[1:], words))
    rest = [np.log1p(len(words)), np.log1p(len(data) / count), len(set(words)) / count**0.75, again / count]
    return np.concatenate([np.sqrt(pairs / max(len(kinds) - 1, 1)), rest]).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


@dataclass
class QualityModel:
    """One hidden layer over scaled features; without weights it knows nothing and gives 0.5."""

    weights: dict[str, np.ndarray]
    prior: float | None = None

    def hidden(self, rows: np.ndarray) -> np.ndarray:
        return np.tanh((rows - self.weights["mean"]) / self.weights["spread"] @ self.weights["in"] + self.weights["in_bias"])

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return self.hidden(rows) @ self.weights["out"] + self.weights["out_bias"]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(rows)) if self.weights else np.full(len(rows), 0.5)


def _pull(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> tuple[np.ndarray, np.ndarray]:
    """The slope of the risk by each logit, for positive and for unlabelled texts.

    With a prior: the non-negative risk under the sigmoid loss.  While the estimated risk over
    negative texts is below zero, the model fits noise, and the step goes the other way.
    Without one: the logistic loss of telling the two samples apart.
    """
    p, u = _sigmoid(positive), _sigmoid(unlabelled)
    if prior is None:
        return (p - 1) / len(p), u / len(u)
    p_slope, u_slope = prior * p * (1 - p) / len(p), u * (1 - u) / len(u)
    if u.mean() - prior * p.mean() < 0:
        return p_slope, -u_slope
    return -2 * p_slope, u_slope


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, epochs: int = 60, seed: int = 0) -> QualityModel:
    """Fit a model to the features of both samples by Adam on small batches."""
    random = np.random.default_rng(seed)
    everything = np.concatenate([positive, unlabelled])
    weights = {
        "mean": everything.mean(axis=0),
        "spread": everything.std(axis=0) + 1e-3,
        "in": random.normal(0, everything.shape[1] ** -0.5, (everything.shape[1], HIDDEN)),
        "in_bias": np.zeros(HIDDEN),
        "out": random.normal(0, HIDDEN**-0.5, HIDDEN),
        "out_bias": np.zeros(1),
    }
    model, step = QualityModel(weights, prior), 0
    moments = {k: (np.zeros_like(weights[k]), np.zeros_like(weights[k])) for k in ("in", "in_bias", "out", "out_bias")}
    batches = max(1, len(everything) // 600)
    for _ in range(epochs):
        orders = random.permutation(len(positive)), random.permutation(len(unlabelled))
        for chosen in zip(*(np.array_split(order, batches) for order in orders)):
            if not all(map(len, chosen)):
                continue
            step += 1
            rows = np.concatenate([positive[chosen[0]], unlabelled[chosen[1]]])
            hidden = model.hidden(rows)
            logits = hidden @ weights["out"] + weights["out_bias"]
            pull = np.concatenate(_pull(*np.split(logits, [len(chosen[0])]), prior))
            back = pull[:, None] * weights["out"] * (1 - hidden**2)
            slopes = {"out": hidden.T @ pull, "out_bias": pull.sum(keepdims=True), "in_bias": back.sum(axis=0)}
            slopes["in"] = ((rows - weights["mean"]) / weights["spread"]).T @ back
            for name, (first, second) in moments.items():
                slope = slopes[name] + 1e-4 * weights[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[name] -= rate * first / (np.sqrt(second) + 1e-8)
    return model


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positive texts among unlabelled ones.

    A first model tells the two samples apart on one half of each.  On the other half, the texts
    above a score hold a share of the positive and a share of the unlabelled ones.  Where only
    positive texts score so high, the two shares stand in the ratio of the prior; elsewhere the
    ratio is larger.  So the smallest ratio is taken, at the score where its upper bound
    (95 %) is least.
    """
    model = fit(positive[::2], unlabelled[::2], None, epochs=20)
    good, mixed = np.sort(model.logits(positive[1::2])), np.sort(model.logits(unlabelled[1::2]))
    if not len(good) or not len(mixed):
        return 0.5
    above = 1 - np.arange(len(good)) / len(good)
    all_above = 1 - np.searchsorted(mixed, good) / len(mixed)
    doubt = np.sqrt(np.log(80) / 2) * (len(good) ** -0.5 + len(mixed) ** -0.5)
    best = np.argmin((all_above + doubt) / above)
    return float(np.clip(all_above[best] / above[best], 0.01, 0.99))


def learn(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """The classifier learned from the features of trusted and of unlabelled texts."""
    if len(positive) < 2 or len(unlabelled) < 2:
        return QualityModel({})
    return fit(positive, unlabelled, estimated_prior(positive, unlabelled))


def _share(rows: DataFrame, wanted: int) -> Column:
    """Whether a hash of ``doc_id`` picks a row, so that about ``wanted`` of ``rows`` are picked."""
    limit = int(_CHANCES * min(1.0, wanted / max(rows.count(), 1)))
    return F.pmod(F.xxhash64("doc_id"), F.lit(_CHANCES)) < limit


def train_quality(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Learn from ``docs`` as unlabelled texts and from those whose ``doc_id`` is in ``trusted``.

    About ``POSITIVE_ROWS`` and ``UNLABELLED_ROWS`` texts are picked by a hash of their id, and
    whole texts are turned into features where they lie.  Documents without an id aren't
    learned from.  Without any trusted text, the model gives every text 0.5.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", text_column())
    trusted = trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
    trusted = trusted.where(_share(trusted, POSITIVE_ROWS)).withColumn("trusted", F.lit(True))
    picked = docs.withColumn("unlabelled", _share(docs, UNLABELLED_ROWS)).join(F.broadcast(trusted), "doc_id", "left")
    picked = picked.where("trusted OR unlabelled").select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"), "unlabelled")

    def measure(batch):
        rows = [features(text).tobytes() for text in batch.column("text").to_pylist()]
        return {"trusted": batch.column("trusted"), "unlabelled": batch.column("unlabelled"), "row": rows}

    found = sorted(map(tuple, map_batches(picked, measure, "trusted boolean, unlabelled boolean, row binary").collect()))
    kinds = [[np.frombuffer(row[2], np.float32) for row in found if row[kind]] for kind in (0, 1)]
    return learn(*(np.array(rows, np.float64).reshape(-1, FEATURES) for rows in kinds))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` of every row, from its whole text alone.

    A score is between 0 and 1, and higher for better texts.  A null text is scored as an empty
    one; rows that repeat are scored each; other columns are neither read nor returned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # under a thousand weights

    def score(batch):
        rows = np.array([features(text) for text in batch.column("text").to_pylist()], np.float64)
        return {"doc_id": batch.column("doc_id"), "score": sent.value.scores(rows)}

    return map_batches(docs.select("doc_id", text_column()), score, "doc_id long, score double")


def is_held_out() -> Column:
    """One document in three, by the CRC-32 of its id, is kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the stored documents, learned from those marked as good in ``labels``."""
    docs = read_documents(spark, folder)
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    model = train_quality(docs.where(~is_held_out()), good.where(~is_held_out()))
    found = score_quality(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return found.select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
