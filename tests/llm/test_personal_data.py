"""Personal data, against patterns that are tried at every place, and on
made-up data that the network has not seen."""

import re
from random import Random

import numpy as np
import pytest

from stationpulse.llm import queries
from stationpulse.llm.personal_data import (
    KINDS, Tagger, all_spans, examples, find_personal_data, is_card, is_ip, is_phone, made_up, tagged_spans, train, usual_spans)

from tests.llm.conftest import words

PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda text: is_ip(text.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
}


def by_patterns(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, (pattern, right) in PATTERNS.items()
                  for m in re.finditer(pattern, text) if right(m[0]))


def test_rules_equal_the_patterns():
    chance = Random(1)
    for _ in range(4000):
        text = "".join(chance.choices(["1", "23", "0", "255", ".", ".", "@", "@", "a", "-", " ", "+", "_", "(", "é"], k=40))
        assert [(start, KINDS.index(kind), end) for kind, start, end in usual_spans(text)] == by_patterns(text)


def test_card_numbers():
    # Made up; the last digit is a checksum.
    assert is_card("4539 1488 0343 6467") and not is_card("4539 1488 0343 6468") and not is_card("00000")


def test_gradients_equal_small_differences():
    net = Tagger.new(3, np.random.default_rng(0))
    for weights in (net.inputs, net.hidden):
        weights[:] = [w.astype(float) for w in weights]
    net.output, net.follows = net.output.astype(float), net.follows + 0.1
    rows, tags = (a[:, :20] for a in examples(["some words"], 4, Random(3)))
    _, gradients = net.gradients(rows, tags)
    for weights, gradient in zip(net.weights(), gradients):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for change in (1e-4, -2e-4):
            weights[at] += change
            losses.append(net.gradients(rows, tags)[0])
        weights[at] += 1e-4
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-3)


def test_finds_other_spellings_and_leaves_other_numbers():
    net = train([words(seed, 30) for seed in range(200)])
    chance, texts, expected = Random(99), [], []
    for n in range(1000):
        kind, item = made_up(chance)
        before = words(1000 + n, 20)
        texts.append(f"{before} {item} {before}")
        expected.append(kind and (kind, len(before) + 1, len(before) + 1 + len(item)))
    found = [all_spans(text, usual_spans(text), tagged) for text, tagged in zip(texts, tagged_spans(texts, net.tags))]
    clean = [spans for spans, span in zip(found, expected) if span is None]
    private = [span in spans for spans, span in zip(found, expected) if span]
    assert sum(map(bool, clean)) <= 0.02 * len(clean)
    assert np.mean(private) >= 0.85


def test_odd_rows(spark, docs, no_docs, rows):
    found = find_personal_data(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert not any(r.spans for r in found)
    assert find_personal_data(no_docs).collect() == []
    # Made up: numbers and addresses for the test, one in a very long text.
    text = "7" * 100_000 + " a" * 100_000 + " call +1 (017) 555-7713 or mail jo.do@mail.example.com"
    (row,) = find_personal_data(spark.createDataFrame([(None, text)], "doc_id long, text string")).collect()
    assert [s.kind for s in row.usual] == ["phone", "email"] and row.doc_id is None
    assert set(row.usual) <= set(row.spans)


def test_report(spark, sf0001):
    report = queries.personal_data_report(spark, sf0001).collect()
    assert len(report) == 200 and sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in report) > 0
