"""Fingerprints, language, licences and the pipeline."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from clicktrail.llm import fingerprints, language_id, licences

SCHEMA = "doc_id long, text string, range int, licence string"


def table(spark, texts, first: int = 0):
    return spark.createDataFrame([(first + i, t, 0, "") for i, t in enumerate(texts)], SCHEMA)


def test_fingerprints_of_texts_and_edits(spark):
    story = "The keeper of the lighthouse walked to the harbour and waited for a ship that was late. " * 3
    texts = [story, None, "", "Nothing", story, "In the garden of an old house the roses climb on walls by the gate.", "!!", "é" * 9]
    found = fingerprints.fingerprint_edits(table(spark, texts).repartition(3), 4).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == list(range(len(texts)))
    plain = [t or "" for t in texts]
    for i, row in enumerate(found):
        own, following = plain[i], plain[(i + 1) % len(texts)]
        changed = len(own) // 4
        edited = own[: len(own) - changed] + following[:changed]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = map(fingerprints.signatures, (own, edited, following))
        assert row.fingerprint == fingerprints.as_string(a) and row.edited_fingerprint == fingerprints.as_string(b)
        assert (row.near_edited, row.near_next) == (fingerprints.likeness(a, b), fingerprints.likeness(a, c))
    assert found[0].fingerprint == found[4].fingerprint != found[5].fingerprint
    assert found[0].near_edited > 0.5 > found[4].near_next
    assert fingerprints.fingerprint_edits(table(spark, texts).limit(0), 4).count() == 0


def test_signatures_follow_common_words():
    a = fingerprints.signatures("The red fox and the grey wolf")
    assert len(a) == 3  # the red fox; and grey wolf; the grey wolf
    assert fingerprints.likeness(a, a) == 1 and fingerprints.likeness(a, a[:1]) == 1 / 3
    assert fingerprints.likeness(a, a[:1], least=0.5) == 0


def test_languages_of_held_out_documents(spark, mid_dir):
    found = language_id.language_id_job(spark, mid_dir)
    known = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    held_out = found.join(known, "doc_id").where("held_out").toPandas()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.95 and held_out.score.between(0, 1).all()


def test_language_of_odd_texts(spark):
    network = language_id.train(["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    texts = [None, "", "123 !?", "the dog", "the cat and the dog " * 400]
    found = language_id.predict_languages(table(spark, texts), network).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "en", "en"] and found[0].score == 0
    assert language_id.predict_languages(table(spark, texts), language_id.train([], [])).where("lang_pred = 'und'").count() == 5


def test_licences_inside_texts(spark):
    mit, notice = licences.TEMPLATES["MIT"], licences.TEMPLATES["MIT-notice"]
    changed = mit.replace("without restriction", "with no limits").replace(" ", "\n")
    texts = [None, "", "one", "No licence at all.", f"Some words. {notice} More words.", f"{notice} {notice}", f"Before {changed} after", mit]
    found = licences.scan_licences(table(spark, texts)).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.licence, r.first_word) for r in found] == [
        (4, "MIT-notice", 2), (5, "MIT-notice", 0), (5, "MIT-notice", 5), (6, "MIT", 1), (7, "MIT", 0),
    ]
    assert found[3].likeness < 1 == found[4].likeness
    assert licences.scan_licences(table(spark, texts).limit(0)).count() == 0


def test_neighbouring_licences_are_told_apart(spark):
    notice = "This work is licensed under the GNU {}General Public License, version {}."
    texts = [*licences.TEMPLATES.values(), notice.format("", 1), "Licensed under CC BY 1.0.", "Copyright 2020 A. Writer. All rights reserved."]
    found = licences.scan_licences(table(spark, texts)).orderBy("doc_id", "first_word").collect()
    names = [*licences.TEMPLATES, "All-rights-reserved"]
    assert [r.licence for r in found] == names and [r.doc_id for r in found] == [*range(len(names) - 1), len(texts) - 1]
    kinds = [("", 2, "GPL-2.0"), ("", 3, "GPL-3.0"), ("Lesser ", 3, "LGPL-3.0"), ("Affero ", 3, "AGPL-3.0")]
    for kind, version, name in kinds:
        assert licences.TEMPLATES[f"{name}-notice"] == notice.format(kind, version)


def test_notices_as_people_write_them(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0-named",
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.": "CC-BY-SA-3.0-available",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0-identifier",
        "# SPDX-License-Identifier: MIT": "MIT-identifier",
        "Licensed under the GNU GPL v3.": "GPL-3.0-short-gnu-notice",
        "Licensed under the GPL v2.": "GPL-2.0-short-notice",
        "SPDX-License-Identifier: Unknown-9": None,
        "Licensed under the GNU GPL v1.": None,
        "She works in the creative field and commons.": None,
    }
    found = licences.scan_licences(table(spark, [f"Some words. {n} More words." for n in notices])).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [(i, name) for i, name in enumerate(notices.values()) if name]


def test_pipeline_keeps_clean_documents_and_drops_copies(spark, tmp_path):
    """Texts made up for the test: clean ones, a near copy, a shared passage and texts without letters."""
    def made_up(name: str, count: int) -> str:
        return " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(count))

    shared, clean = made_up("shared", 60), made_up("clean", 200)
    texts = [clean, clean + " end", made_up("first", 90) + " " + shared, made_up("second", 90) + " " + shared, None, "", "123"]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    left, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in left.collect()})
    assert sorted(kept[0]) == [0, 1, 2, 3] and sorted(kept[1]) == [0, 2, 3]
    assert kept[2][0] == clean and "sharedab" not in kept[2][2] + kept[2][3]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 2, 3}
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_pipeline_keeps_documents_with_null_or_repeated_ids(spark, tmp_path):
    """Texts made up for the test, each long enough to be cut if it were taken for a repeat."""
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(90)) for name in ("ant", "bee", "cat", "dog", "eel"))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, d), (None, d), (None, e), (None, None), (3, "12")]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    left = spark.createDataFrame(docs, schema).repartition(3)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        found = {r.doc_id: r.text for r in left.collect()}
        assert sorted(found.values()) == [a, b, c, d, e] and found[1] == a and found[2] in (b, c)
        assert left.count() == 5 and None not in found


def test_pipeline_keeps_documents_without_any_known_language(spark, tmp_path):
    docs = [(i, t, None, "web", len(t or "")) for i, t in enumerate(["some words", "andere Worte", "12", None])]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.known_language(spark, docs, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang) for r in found] == [(0, "und"), (1, "und")]


def test_cut_passages_leave_whole_characters_with_one_python_worker_a_task(spark):
    """The last bytes of é and ũ are equal, so the repeated passage begins inside them; made up for the test."""
    passage = " ".join(f"w{i}" for i in range(100))
    rows = [(1, f"start é{passage}", 0), (2, f"other ũ{passage}", 0), (3, "alone ß", 0)]
    left = corpus_pipeline.without_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert {tuple(r) for r in left.collect()} == {(1, "start ", 6), (2, "other ", 6), (3, "alone ß", 7)}
    assert "EvalPython" not in left._jdf.queryExecution().optimizedPlan().toString()


def test_own_ids_beside_columns_of_any_name(spark):
    """Made-up rows: a repeated row, two texts under one id, and rows without an id."""
    rows = [(1, "a", 7), (1, "a", 7), (2, "b", 7), (2, "c", 8), (None, "x", 1), (None, "x", 1), (None, None, 1), (4, None, 0)]
    found = corpus_pipeline.with_own_ids(spark.createDataFrame(rows, "doc_id long, text string, owner int")).collect()
    assert len({r.doc_id for r in found}) == len(found) == 6
    assert {(r.text, r.owner) for r in found} == {("a", 7), ("b", 7), ("c", 8), ("x", 1), (None, 1), (None, 0)}
