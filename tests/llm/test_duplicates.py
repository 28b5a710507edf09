"""Near duplicates, repeated passages and linked vectors by brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from stationpulse.llm import simhash
from stationpulse.llm.components import components
from stationpulse.llm.passages import without_repeats
from stationpulse.llm.vectors import near_duplicate_vectors, visits
from tests.llm.conftest import words


def groups(nodes, linked):
    """Smallest member of each node's component."""
    first = {n: n for n in nodes}
    while True:
        new = {a: min([first[a], *(first[b] for b in nodes if linked(a, b))]) for a in nodes}
        if new == first:
            return first
        first = new


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(1, 41)} | {101: 100}


@pytest.mark.parametrize("compared", [64, 1])
def test_fingerprints_link_at_two_bits(spark, monkeypatch, compared):
    monkeypatch.setattr(simhash, "COMPARED", compared)
    random = np.random.default_rng(1)
    prints = set(random.integers(-2**63, 2**63 - 1, 10).tolist()) | {0, 1, 7, -1}
    for p in list(prints):
        prints |= {int(np.int64(p) ^ np.int64(1 << int(a)) ^ np.int64(1 << int(b))) for a, b in random.integers(0, 62, (4, 2))}
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 2).collect()

    def close(a, b):
        return bin((a ^ b) & (2**64 - 1)).count("1") <= 2

    assert all(close(a, b) for a, b in pairs)
    found = {frozenset(p) for p in pairs}
    assert groups(prints, close) == groups(prints, lambda a, b: frozenset((a, b)) in found)


def test_near_duplicates_of_odd_documents(docs, no_docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got[3] == (got[4][0], 3) and got[4][1] == 3
    assert {got[n] for n in (5, 6, 7)} == {("0" * 16, 5)}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_repeated_passages_go(docs, no_docs, rows):
    texts = {r[0]: (r[1] or "").encode().split() for r in rows}
    starts = Counter(tuple(t[n:n + 35]) for r in rows for t in [texts[r[0]]] for n in range(len(t) - 34))
    want = {}
    for doc_id, t in texts.items():
        gone = {m for n in range(len(t) - 34) if starts[tuple(t[n:n + 35])] > 1 for m in range(n, n + 35)}
        want[doc_id] = (len(t), len(gone), b" ".join(w for n, w in enumerate(t) if n not in gone).decode())
    got = without_repeats(docs, 35).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want
    assert without_repeats(no_docs, 35).count() == 0


def test_passages_shared_with_a_text_without_id_go(spark):
    shared, whole = words(1, 60), words(2, 30) + " " + words(3, 60) + " " + words(4, 30)
    rows = [(1, f"{words(5, 30)} {shared} {words(6, 30)}"), (None, f"{words(7, 30)} {shared} {words(8, 30)}"),
            (2, whole), (None, whole), (3, f"{words(9, 30)} {words(3, 60)} {words(10, 30)}")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 35).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (0, 0), (1, 60), (2, 120), (3, 60)]


def test_close_vectors_across_a_boundary_visit_each_other():
    points, books = np.zeros((2, 64)), [np.zeros((2, 32)), np.ones((1, 32))]
    books[0][:, 0] = -0.5, 0.5
    points[:, 0] = -0.18, 0.019
    points[:, 63] = np.sqrt(1 - points[:, 0] ** 2)
    assert points[0] @ points[1] >= 0.98
    homes, cells = visits(points, books, 0.98)
    assert homes.tolist() == [0, 1] and cells.all()


def test_vectors_link_within_a_label(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((6, 16))
    rows = [(n, (centres[n % 6] + 0.03 * random.standard_normal(16) * (n % 3)).tolist(), n % 2) for n in range(90)]
    bad = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, [None] * 16, 1), (94, rows[0][1], None), (95, [], 1), (96, [1.0, 2.0], 1)]
    units = {n: (np.array(v) / np.linalg.norm(v), label) for n, v, label in rows}

    def linked(a, b):
        return a != b and units[a][1] == units[b][1] and units[a][0] @ units[b][0] >= 0.98

    first = groups(units, linked)
    want = {n: (sum(linked(n, m) for m in units), first[n]) for n in units} | {n: (0, n) for n, _, _ in bad}
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table, 0.98).collect()} == want
    assert near_duplicate_vectors(table.limit(0), 0.98).count() == 0
