"""Spelling variants: words that differ by one letter, and the form to prefer.

The words of the corpus are kept as two tries, one that spells them forward and
one that spells them backward.  Numbers of nodes follow from the letters on the
way to them, so that all tasks number a node alike.  A word with one letter
skipped is then a pair of integers: the node before the gap and the node behind
it.  Words that share such a pair differ by one replaced letter; a word whose
own split into two nodes is such a pair lacks the letter.  At most one word for
each letter of the alphabet shares a pair, so no group of the join is large.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from stationpulse.llm.storage import saved

#: Distinct words that a task counts before it passes the counts on.
COUNTED = 500_000
#: Letters of words whose trie nodes are computed together.
TOGETHER = 1 << 20

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_FORWARD, _BACKWARD = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def letter_runs(text: str) -> Iterable[str]:
    """All longest stretches of Latin letters."""
    return LETTERS.findall(text) if len(text) < 1 << 20 else (run[0] for run in LETTERS.finditer(text))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word, A to Z in lower case: word and n."""
    def batch(counts: Counter) -> pa.RecordBatch:
        # Bytes are lower-cased in the ASCII range only.
        words = pa.array([w.encode().lower().decode() for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def count(batches):
        counts: Counter[str] = Counter()
        for texts in batches:
            for text in texts.column("text"):
                counts.update(letter_runs(text.as_py() or ""))
                if len(counts) > COUNTED:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _powers(base: int, number: int) -> np.ndarray:
    powers = np.full(number, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def trie_nodes(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Numbers of the trie nodes before and after each letter of some words.

    ``letters`` holds the words' code points one after another.  Returns the
    forward nodes before and after each letter, then the backward nodes behind
    and before it.
    """
    first = np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = first + np.repeat(lengths, lengths)
    at = np.arange(len(letters))
    values, longest = letters * np.uint64(0xD6E8FEB86659FD93), int(lengths.max())
    # Sums wrap around alike everywhere, so differences of running sums hold.
    zero = np.zeros(1, np.uint64)
    forward = np.concatenate([zero, np.cumsum(values * _powers(_FORWARD, longest)[at - first], dtype=np.uint64)])
    backward = np.concatenate([zero, np.cumsum(values * _powers(_BACKWARD, longest)[last - 1 - at], dtype=np.uint64)])
    return (forward[at] - forward[first], forward[at + 1] - forward[first],
            backward[last] - backward[at + 1], backward[last] - backward[at])


def _node_pairs(words: DataFrame) -> DataFrame:
    """Pairs of trie nodes around each skipped letter and at each split.

    Returns prefix, suffix, id, at (letters before the gap or split), skips
    (whether a letter is skipped) and drops (whether the word without this
    letter is to be compared with others: of equal letters in a row only the
    first is, as the others leave the same).
    """
    names = ["prefix", "suffix", "id", "at", "skips", "drops"]

    def nodes(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths) - 1
        before, after, behind, here = trie_nodes(letters, lengths)
        place = np.arange(len(letters)) - np.repeat(ends + 1 - lengths, lengths)
        drops = (place == 0) | (letters != np.roll(letters, 1))
        owners, n = np.repeat(ids, lengths), len(letters)
        columns = [np.concatenate([before, before, after[ends]]).view(np.int64),
                   np.concatenate([behind, here, np.zeros(len(ids), np.uint64)]).view(np.int64),
                   np.concatenate([owners, owners, ids]), np.concatenate([place, place, lengths]).astype(np.int32),
                   np.arange(2 * n + len(ids)) < n, np.concatenate([drops, np.zeros(n + len(ids), bool)])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    def spell(batches):
        for batch in batches:
            ids, texts, letters = [], [], 0
            for word_id, word in zip(batch.column("id").to_pylist(), batch.column("word")):
                ids.append(word_id)
                texts.append(word.as_py())
                letters += len(texts[-1])
                if letters > TOGETHER:
                    yield nodes(ids, texts)
                    ids, texts, letters = [], [], 0
            if ids:
                yield nodes(ids, texts)

    return words.select("id", "word").mapInArrow(
        spell, "prefix long, suffix long, id long, at int, skips boolean, drops boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that differ by exactly one inserted,
    deleted or replaced letter, in both directions.

    ``words`` has id, word and n, no word twice.  Returns word, n, near and
    near_n, with one row for each ordered pair.
    """
    pairs = _node_pairs(words)
    a, b = pairs.filter("skips").alias("a"), pairs.alias("b")
    same = (F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.suffix") == F.col("b.suffix"))
    links = a.join(b, same & F.when(F.col("b.skips"), F.col("a.id") < F.col("b.id")).otherwise(F.col("a.drops"))).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("near_id"), F.col("a.at").alias("at"), F.col("b.skips").alias("replaced"))
    near = words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))

    def gap(word: str):
        return F.concat(F.substring(word, F.lit(1), F.col("at")), F.substring(word, F.col("at") + 2, F.length(word)))

    # Nodes with equal numbers can differ by rare chance; letters decide.
    found = (links.join(words, "id").join(near, "near_id")
             .filter(gap("word") == F.when(F.col("replaced"), gap("near")).otherwise(F.col("near")))
             .select("word", "n", "near", "near_n"))
    other_way = F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(other_way))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: word and root.  A form is always more frequent
    than its word, so there are no circles; each round doubles the steps."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Group the spellings of the corpus' words around their usual forms.

    ``docs`` has text; other columns are ignored, repeated rows count again,
    and null or empty texts have no words.  A word is a longest stretch of Latin
    letters, with A to Z in lower case, of ``least_letters`` letters or more
    that occurs ``least_count`` times or more.  Its form is the most frequent of
    the words that differ by one letter (the first in code-point order, if
    several are), if it is ``times`` times as frequent or more.  Returns word,
    form (or null), root (the last form that forms lead to, or the word itself),
    n, n_near (number of words that differ by one letter) and form_n; no rows if
    there are no such words.
    """
    counted = count_words(docs).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = saved(counted.withColumn("id", F.monotonically_increasing_id()))
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    near = saved(best.withColumn("usual", -F.col("best.n") >= times * F.col("n")).select(
        "word", "n_near", F.when(F.col("usual"), F.col("best.near")).alias("form"), F.when(F.col("usual"), -F.col("best.n")).alias("form_n")))
    roots = _last_forms(near.filter("form IS NOT NULL"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
