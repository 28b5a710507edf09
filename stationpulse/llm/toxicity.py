"""Severity of toxic language by ordinal regression on the words of a text.

A cumulative-link model has one weight for each word or word beginning and a
threshold between each severity grade and the next; the weights are shared by
all thresholds.  The probability that a text is above a threshold grows with
the weighted sum of its words, and the expected severity adds up these
probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stationpulse.llm.samples import even_sample
from stationpulse.llm.storage import saved
from stationpulse.llm.text import pieces

#: Letters of the word beginnings that count as features.
BEGINNINGS = (3, 5, 7)
#: Grades of toxic texts, 1 to this; 0 is a text that isn't toxic.
GRADES = 3

_WORD = re.compile(r"[^\W\d_]+")


def word_counts(text: str | None) -> Counter:
    """How often each word occurs in a whole text, whatever its case."""
    counts: Counter = Counter()
    for part in pieces(text or ""):
        counts.update(_WORD.findall("".join(part).lower()))
    return counts


def features(word: str) -> list[str]:
    """A word and its beginnings, by which inflected forms are told."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n < len(word))]


@dataclass
class Model:
    """Weights of features, thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, counts: Counter) -> np.ndarray:
        """Probability that the severity is above each threshold."""
        known, found = self.weights, Counter()
        for word, n in counts.items():
            for feature in features(word):
                if feature in known:
                    found[feature] += n
        score = sum(known[f] * (1 + np.log(n)) for f, n in found.items())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def grades(counts: list[Counter], toxic: np.ndarray) -> np.ndarray:
    """Order the toxic texts by how many words typical of toxic texts they
    have, and cut them into equally large grades."""
    texts = [Counter(), Counter()]
    for words, label in zip(counts, toxic):
        texts[label].update(words.keys())
    total = np.bincount(toxic, minlength=2) + 2
    typical = {w for w, n in texts[1].items() if n > 2 and (n + 1) / total[1] > 10 * (texts[0][w] + 1) / total[0]}
    number = np.array([sum(c[w] for w in c.keys() & typical) for c in counts])
    found = np.zeros(len(counts), np.int64)
    found[toxic == 1] = 1 + np.searchsorted(np.quantile(number[toxic == 1], np.arange(1, GRADES) / GRADES), number[toxic == 1])
    return found


def typical_features(counts: list[Counter], toxic: np.ndarray, deviations: float = 4.0) -> list[str]:
    """Features that toxic texts have more often than chance explains."""
    texts = [Counter(), Counter()]
    for words, label in zip(counts, toxic):
        texts[label].update({f for w in words for f in features(w)})
    n_clean, n_toxic = np.bincount(toxic, minlength=2)
    found = []
    for feature, n in texts[1].items():
        share = (n + texts[0][feature]) / len(toxic)
        spread = np.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic))
        if n > 2 and n / n_toxic - texts[0][feature] / n_clean > deviations * spread:
            found.append(feature)
    return sorted(found)


def fit(counts: list[Counter], toxic: np.ndarray, rounds: int = 1500, rate: float = 0.03, price: float = 2e-5) -> Model:
    """Fit weights and thresholds to labelled texts by gradient steps.

    No weight is negative, so that no word makes a text less toxic.
    """
    known = typical_features(counts, toxic)
    row, column, value = _matrix(counts, known)
    above = (grades(counts, toxic)[:, None] > np.arange(GRADES)).astype(float)
    size = len(known)
    both = np.concatenate([np.full(size, 0.3), np.linspace(1, 3, GRADES)])
    first, second = np.zeros_like(both), np.zeros_like(both)
    for step in range(1, rounds + 1):
        score = np.bincount(row, value * both[column], len(counts))
        error = (1 / (1 + np.exp(np.clip(both[size:] - score[:, None], -50, 50))) - above) / len(counts)
        slope = np.concatenate([np.bincount(column, value * error.sum(1)[row], size) + price * both[:size], -error.sum(0)])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        both -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        both[:size] = np.maximum(both[:size], 0)
        both[size:] = np.maximum.accumulate(both[size:])
    return Model({f: float(w) for f, w in zip(known, both) if w}, both[size:])


def _matrix(counts: list[Counter], known: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of each feature that a text has."""
    number = {f: n for n, f in enumerate(known)}
    columns, values = [], []
    for c in counts:
        found: Counter = Counter()
        for w, n in c.items():
            for f in features(w):
                if f in number:
                    found[number[f]] += n
        columns.append(np.fromiter(found.keys(), np.int64, len(found)))
        values.append(1 + np.log(np.fromiter(found.values(), float, len(found))))
    return np.repeat(np.arange(len(counts)), [len(c) for c in columns]), np.concatenate(columns), np.concatenate(values)


def toxicity(docs: DataFrame, labels: DataFrame, documents: int = 3000) -> DataFrame:
    """Grade the toxicity of every whole text.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1); other
    columns are ignored.  The model learns from ``documents`` labelled texts
    at most, half of them toxic if there are enough, so that it also learns
    where few texts are; its probabilities hold for such a mix.  Returns
    doc_id, expected_severity (0 to 3), severity (the grade it is nearest to)
    and toxic (more likely so than not), one row for each row of ``docs``.  A
    null text isn't toxic, nor is any without labels of both kinds to learn
    from.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    usable = saved(labels.filter("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
                   .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"))
    chosen = even_sample(usable, "toxic", documents)

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([list(word_counts(t.as_py()).items()) for t in batch.column("text")],
                                                 pa.map_(pa.string(), pa.int32()))], names=["toxic", "counts"])

    # At most `documents` rows of a long and an int.
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text").mapInArrow(count, "toxic int, counts map<string,int>")
    rows = [(r["toxic"], Counter(r["counts"])) for r in labelled.toLocalIterator()]
    toxic = np.array([t for t, _ in rows], np.int64)
    model = fit([c for _, c in rows], toxic) if 0 < toxic.sum() < len(toxic) else Model({}, np.full(GRADES, 50.0))
    shared = spark.sparkContext.broadcast(model)

    def grade(batches):
        for batch in batches:
            above = np.array([shared.value.above(word_counts(t.as_py())) for t in batch.column("text")]).reshape(-1, GRADES)
            expected = above.sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(expected), pa.array(np.rint(expected).astype(np.int32)),
                 pa.array(above[:, 0] > 0.5)], names=["doc_id", "expected_severity", "severity", "toxic"])

    return texts.mapInArrow(grade, "doc_id long, expected_severity double, severity int, toxic boolean")
