"""Periodic runs, against a search of all periods at all places."""

from random import Random

import numpy as np
import pytest

from stationpulse.llm import queries
from stationpulse.llm.runs import find_runs, periodic_runs, word_numbers


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def periodic_words(chance: Random) -> list[str]:
    words = []
    for _ in range(chance.randint(1, 5)):
        letters = "abcdefghij"[:chance.choice([1, 2, 3, 10])]
        unit = chance.choices(letters, k=chance.randint(1, chance.choice([3, 10, 40, 90])))
        words += (unit * chance.randint(1, 40))[:chance.randint(1, 400)]
        words += chance.choices(letters, k=chance.choice([0, 0, 7, 30]))
    return words


@pytest.mark.parametrize("seed", range(5))
def test_finds_every_run_with_its_smallest_period(seed):
    chance = Random(seed)
    for _ in range(60):
        words = periodic_words(chance)
        assert find_runs(word_numbers([w.encode() for w in words])) == all_runs(words)


def test_a_text_of_one_repeated_word_is_one_run():
    assert find_runs(np.zeros(100_000, np.int32)) == [(0, 100_000, 1)]


def test_runs_of_long_texts_are_stitched_from_tiles(spark):
    chance = Random(7)
    texts = [periodic_words(chance) + periodic_words(chance) for _ in range(60)]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id long, text string")
    for row in periodic_runs(docs, tile=256).collect():
        words = texts[row.doc_id]
        expected = [(start, end - start, period) for start, end, period in all_runs(words)]
        assert [tuple(run) for run in row.runs] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed.split() == [w for i, w in enumerate(words) if i not in dropped]


def test_odd_rows(docs, no_docs, rows):
    found = queries.periodic_run_report(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    runs = {r.doc_id: r for r in found}
    assert (runs[9].n_runs, runs[9].start, runs[9].length, runs[9].period, runs[9].exponent_milli) == (1, 0, 90, 1, 90_000)
    for empty in (5, 6, 7):
        assert runs[empty].n_runs == 0 and runs[empty].start is None
        assert runs[empty].runs_sha256 == runs[empty].collapsed_sha256 and runs[empty].runs_sha256.startswith("e3b0c442")
    assert queries.periodic_run_report(no_docs).collect() == []


def test_the_run_that_repeats_most_is_chosen_exactly(spark):
    ends = "p q r s t u v w x y z".split()
    text = " ".join(["a"] * 30 + ends + ["b"] * 30 + ends + ["c", "d"] * 30)
    row = queries.periodic_run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 0, 30, 1)
