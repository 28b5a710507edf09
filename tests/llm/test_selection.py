"""Quality, language, toxicity and mixing on made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stationpulse.llm.language import UNKNOWN, identify_languages, labelled_words, spaced
from stationpulse.llm.mixing import mix, mixed_documents, words_taken
from stationpulse.llm.quality import quality_verdicts
from stationpulse.llm.toxicity import toxicity
from tests.llm.conftest import SCHEMA, words


def test_quality_rejects_outliers_of_a_group(spark, docs, no_docs, rows):
    rest = SCHEMA.count(",") - 3
    usual = [(n, words(n, 150), "en", "a", *[None] * rest) for n in range(100, 160)]
    odd = (999, " ".join(w + "***" for w in words(9, 150).split()), "en", "a", *[None] * rest)
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame([*usual, odd], SCHEMA)).collect()}
    assert all(got[r[0]].kept for r in usual) and not got[999].kept and got[999].n_symbols == 450
    found = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert (found[9].n_words, found[9].n_repeat_words, found[9].base_failed) == (90, 90, True)
    assert (found[5].n_words, found[5].base_failed, found[5].kept) == (0, True, False)
    assert quality_verdicts(no_docs).count() == 0


def test_language_of_held_out_texts(spark, docs, no_docs):
    chance = random.Random(3)
    letters = {"xa": "aeioukmt", "xb": "bdgprzuo"}  # two invented languages
    rows = [(n, " ".join("".join(chance.choices(letters[lang], k=5)) for _ in range(30)), lang)
            for n in range(120) for lang in [("xa", "xb")[n % 2]]]
    table = spark.createDataFrame([*rows, (500, "12 #", "xa"), (501, None, "xb")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(table, F.col("doc_id") % 3 != 1).collect()}
    held_out = [r for r in rows if r[0] % 3 == 1]
    assert sum(got[n].lang_pred == lang for n, _, lang in held_out) >= 0.95 * len(held_out)
    assert got[500].lang_pred == got[501].lang_pred == "und"
    assert identify_languages(no_docs, F.lit(True)).count() == 0


def test_a_rare_language_is_learned(spark):
    rows = [(n, words(n, 5), "xc" if n % 200 == 7 else ("xa", "xb")[n % 2]) for n in range(800)]
    found = labelled_words(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), 30)
    assert sum(n for *_, n in found) == 30 * 5 and sum(n for _, lang, n in found if lang == "xc") == 4 * 5


def test_toxic_texts_are_found(spark, docs, no_docs):
    # The insults are invented for the test.
    texts = [(n, words(n, 60) + (" grumbik" * (1 + n % 3) + " vlotter" if n % 4 == 0 else "")) for n in range(200)]
    table = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(120)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity(table, labels).collect()}
    assert got == {n: n % 4 == 0 for n, _ in texts} | {900: False}
    assert toxicity(no_docs, labels).count() == 0


def test_rare_toxic_texts_are_found(spark):
    # The insult is invented for the test.
    texts = [(n, words(n, 30) + " grumbik" * (n % 100 == 3)) for n in range(1000)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 100 == 3)) for n in range(900)], "doc_id long, toxic int")
    assert {r.doc_id for r in toxicity(table, labels, documents=60).collect() if r.toxic} == set(range(3, 1000, 100))


def test_mix_meets_its_targets(spark, docs, no_docs, rows):
    got = words_taken(*mix(docs, slot_words=64)).collect()
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted((r[0], len((r[1] or "").encode().split())) for r in rows)
    assert all(r.taken <= 3 * r["size"] for r in got)
    sources = {}
    for r in got:
        total = sources.setdefault((r.source_size, r.target), [0])
        total[0] += r.taken
    assert all(abs(taken - target) < 1 for (_, target), (taken,) in sources.items())
    assert sorted(map(tuple, got)) == sorted(map(tuple, words_taken(*mix(docs.repartition(5), slot_words=64)).collect()))
    assert words_taken(*mix(no_docs)).count() == 0


def test_mixed_documents_have_the_words_taken(docs):
    unique = docs.dropDuplicates(["doc_id"])
    taken = {r.doc_id: r.taken for r in words_taken(*mix(unique)).collect()}
    found = mixed_documents(unique)
    assert found.columns == docs.columns
    counts = {}
    for r in found.collect():
        counts[r.doc_id] = counts.get(r.doc_id, 0) + len(r.text.encode().split())
    assert counts == {n: t for n, t in taken.items() if t}


def test_numerals_are_no_letters(spark):
    rows = [(n, text, lang) for n, (text, lang) in enumerate([("the cat sat", "en"), ("die Katze", "de"), ("½ ² ③ Ⅷ 7", "en"), ("é½", "en")])]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert {r.doc_id for r in found.collect() if r.lang_pred == UNKNOWN} == {2}


def test_languages_are_learned_from_all_parts_of_all_words(spark):
    long = "a" * 30 + "z" * 30
    docs = spark.createDataFrame([(1, f"{long} b " * 300, "en"), (2, None, "de")], "doc_id long, text string, lang string")
    assert labelled_words(docs, F.lit(True), 10) == [(long, "en", 300), ("b", "en", 300)]
    assert b"".join(spaced(long)) == f" {long} ".encode()
