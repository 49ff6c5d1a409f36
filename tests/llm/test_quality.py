"""The quality classifier, against labels it hasn't seen and on odd texts."""

from __future__ import annotations

import numpy as np

from clicktrail.llm import quality

SCHEMA = "doc_id long, text string, quality int, score string"


def test_held_out_documents_are_told_apart(spark, mid_dir):
    found = quality.quality_job(spark, mid_dir)
    assert found.count() == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    seen = found.join(labels, "doc_id").where("held_out").toPandas()
    bad, good = seen[seen.quality == 0], seen[seen.quality == 1]
    assert (bad.predicted == 0).mean() > 0.8 and (good.predicted == 1).mean() > 0.9
    assert seen.score.between(0, 1).all() and good.score.mean() > bad.score.mean() + 0.5


def test_the_share_of_good_texts_is_estimated():
    random = np.random.default_rng(5)
    good = random.normal(2, 1, (3000, 4))
    for share in (0.3, 0.8):
        count = int(4000 * share)
        mixed = np.concatenate([random.normal(2, 1, (count, 4)), random.normal(-2, 1, (4000 - count, 4))])
        assert abs(quality.estimated_prior(good, mixed) - share) < 0.06


def test_odd_texts_and_tables(spark):
    """Texts made up for the test: a null, an empty, a very long one, and shouted ones as bad texts."""
    good = [f"The {a} was seen near the {b} by a friend of mine, who told us." for a in ("fox", "owl", "cat", "elk") for b in "abcdefgh"]
    texts = [*good, *(t.upper().replace(" ", "!! ") for t in good), None, "", "a " * 200_000, None]
    docs = spark.createDataFrame([(i // 2 * 2 if i > 65 else i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)
    trusted = docs.where("doc_id < 32").select("doc_id", "score")
    model = quality.train_quality(docs, trusted)
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r.score for r in rows}
    assert min(by_id[i] for i in range(32)) > max(by_id[i] for i in range(32, 64))
    unknowing = quality.train_quality(docs, trusted.limit(0))
    assert {r.score for r in quality.score_quality(docs, unknowing).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), model).count() == 0
