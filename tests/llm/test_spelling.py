"""Spelling variants, against all words that one change of a letter can give."""

import re
from collections import Counter
from random import Random

from stationpulse.llm.spelling import spelling_variants


def variants(texts, least_letters, least_count, times):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    alphabet = set("".join(words))
    rows, forms = {}, {}
    for w, n in words.items():
        near = {w[:i] + c + w[i + cut:] for i in range(len(w) + 1) for c in ["", *alphabet] for cut in (0, 1)}
        near = sorted((x for x in near - {w} if x in words), key=lambda x: (-words[x], x))
        forms[w] = near[0] if near and words[near[0]] >= times * n else None
        rows[w] = (forms[w], n, len(near), words.get(forms[w]))
    for w, row in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = (w, row[0], root, *row[1:])
    return sorted(rows.values())


def found(spark, texts, **limits):
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    return sorted(tuple(r) for r in spelling_variants(docs, **limits).collect())


def test_equals_a_search_of_all_changes(spark):
    chance = Random(2)
    texts = [" ".join("".join(chance.choices("abÉé", k=chance.randint(1, 7))) for _ in range(int(5 ** chance.uniform(0, 4))))
             for _ in range(40)] + [None, "", "Abab-aaab aaab_aab 1aab2", "aab aab"]
    limits = dict(least_letters=2, least_count=2, times=2)
    expected = variants(texts, **limits)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert found(spark, texts, **limits) == expected


def test_long_and_missing_words(spark):
    long = "x" * 200_000
    assert found(spark, [f"{long} {long}y {long} {long}y"]) == [(long, None, long, 2, 1, None), (long + "y", None, long + "y", 2, 1, None)]
    assert found(spark, ["short words", None]) == []
    assert found(spark, []) == []


def test_odd_rows(docs, rows):
    result = spelling_variants(docs.withColumnRenamed("source", "n").withColumnRenamed("lang", "word"), least_letters=2)
    assert sorted(tuple(r) for r in result.collect()) == variants([r[1] for r in rows], 2, 2, 10)
