"""Periodic runs: stretches of words that go on repeating with one period.

A long text is cut into overlapping tiles, small ones for short periods and
eight times larger ones for each further range of periods.  Tiles are searched
independently, so that one long text occupies many tasks; what they find of a
run is brought together by document and period and stitched.  A text that fits
into one tile has nothing to stitch.

In a tile, periods are taken by octaves.  A run with a period of at least g
words repeats the g words that begin at one of every g places, its boundary.
Where these words return after a period, the lengths up to which the tile
agrees with itself, shifted by that period, are measured from the boundary in
both directions (two values of a Z-function), which gives the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stationpulse.llm.storage import saved

#: Words in a tile of the smallest size; a power of two, 256 at least.
TILE = 1 << 13
#: A run has at least so many words, and at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

RUNS = "array<struct<start:long,length:long,period:long>>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Number words so that equal words, and only they, have equal numbers."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def _doubled(grams: np.ndarray, length: int) -> np.ndarray:
    """Hashes of twice as many words from those of ``length`` words."""
    first, second = grams[:-length], grams[length:]
    return (first ^ first >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + (second ^ second >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)


@cache
def _shorter_periods(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Each period from ``low`` with its quotients by prime numbers: a stretch
    that has a shorter period, too, has one of these."""
    owners, quotients = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    prime = np.ones(high, bool)
    for r in range(2, high):
        if prime[r]:
            prime[2 * r::r] = False
            multiples = np.arange(-(-low // r) * r, high, r)
            owners.append(multiples)
            quotients.append(multiples // r)
    owner, quotient = np.concatenate(owners), np.concatenate(quotients)
    order = np.argsort(owner, kind="stable")
    return owner[order], quotient[order]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading items in which two sequences agree."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        stop = min(at + step, end)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, 2 * step
    return end


def _boundaries(grams: np.ndarray, length: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Places, ``length`` apart, whose next ``length`` words return after a
    period from ``low`` to below ``high`` and not after a part of it."""
    padded = np.concatenate([grams, np.zeros(high, np.uint64)])
    here = grams[::length]
    later = np.lib.stride_tricks.sliding_window_view(padded[low:], high - low)[:len(grams):length]
    row, column = np.nonzero(later == here[:, None])
    place, period = row * length, column + low
    inside = place + period < len(grams)
    place, period = place[inside], period[inside]
    if len(place) == 0:
        return place, period
    owner, quotient = _shorter_periods(low, high)
    first, last = np.searchsorted(owner, period), np.searchsorted(owner, period, "right")
    shorter = np.zeros(len(place), bool)
    for n in range(int((last - first).max())):
        some = np.flatnonzero(first + n < last)
        at, part = place[some], quotient[first[some] + n]
        end = at + np.maximum(period[some] - part - length, 0)
        shorter[some] |= (grams[at] == grams[at + part]) & (grams[end] == grams[end + part])
    return place[~shorter], period[~shorter]


def find_runs(words: np.ndarray, low: int = 1, high: int | None = None) -> list[tuple[int, int, int]]:
    """Find the runs with a smallest period from ``low`` to below ``high``.

    ``low`` is 1 or a power of two from 16.  Returns start, end and period.
    """
    high = min(high or len(words), len(words) // LEAST_PERIODS + 1)
    if len(words) < LEAST_WORDS or low >= high:
        return []
    grams = words.astype(np.uint64) + np.uint64(1)
    for length in (1, 2, 4):
        grams = _doubled(grams, length)
    in_order = np.sort(grams)
    if not (in_order[1:] == in_order[:-1]).any():
        return []
    found, length, first = set(), 8, 1
    while first < high:
        if 2 * length > low:
            ends: dict[int, int] = {}
            for place, period in zip(*(a.tolist() for a in _boundaries(grams, length, first, min(2 * length, high)))):
                if place + period < ends.get(period, 0):
                    continue
                after = _agreement(words[place:], words[place + period:])
                before = _agreement(words[:place][::-1], words[:place + period][::-1])
                start, end = place - before, place + period + after
                ends[period] = end
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.add((start, end, period))
        if len(grams) <= length:
            break
        grams, first, length = _doubled(grams, length), 2 * length, 2 * length
    return sorted(found)


def tiles(number: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut so many words into tiles: start, end, and the periods to look for.

    Tiles overlap by half, and a run of the least length that a period allows
    fits into half a tile.  So some tile holds each part of a run whole.
    """
    low = 1
    while True:
        high = size // 8 if size < number else number
        for start in range(0, max(number - size // 2, 1), size // 2):
            yield start, min(start + size, number), low, high
        if size >= number:
            return
        low, size = high, 8 * size


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, but of each run only its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [w for w, keep in zip(words, kept) if keep]
    return b" ".join(words).decode()


def _stitched(fragments: DataFrame) -> DataFrame:
    """Join what tiles found of one run.  Fragments with the same period that
    share as many words as the period belong to the same run."""
    by_start = Window.partitionBy("row", "period").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before - F.col("period"), F.lit(True)).cast("int")
    whole = (fragments.distinct().withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_start))
             .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    run = F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period")
    return whole.groupBy("row").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def _long_texts(docs: DataFrame, size: int) -> DataFrame:
    """Add the runs of texts that take several tiles."""
    texts = saved(docs.withColumn("row", F.monotonically_increasing_id()))

    def cut(batches):
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                words = word_numbers(text.as_py().encode().split())
                for start, end, low, high in tiles(len(words), size):
                    yield pa.RecordBatch.from_pylist([
                        {"row": row, "at": start, "low": low, "high": high, "words": words[start:end].tobytes()}])

    def search(batches):
        for batch in batches:
            for tile in batch.to_pylist():
                found = find_runs(np.frombuffer(tile["words"], np.int32), tile["low"], tile["high"])
                if found:
                    start, end, period = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([tile["row"]] * len(found), pa.int64()), pa.array(period, pa.int64()),
                         pa.array([s + tile["at"] for s in start], pa.int64()), pa.array([e + tile["at"] for e in end], pa.int64())],
                        names=["row", "period", "start", "end"])

    cuts = texts.select("row", "text").mapInArrow(cut, "row long, at long, low long, high long, words binary")
    dealt = cuts.repartition(F.col("row"), F.col("low"), F.col("at"))
    return texts.join(_stitched(dealt.mapInArrow(search, "row long, period long, start long, end long")), "row", "left").select(
        "doc_id", "text", "runs")


def periodic_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Find all runs of every whole text, and cut each to its first period.

    ``docs`` has doc_id and text; other columns are ignored.  A run is a
    stretch of at least 24 words and three periods that no neighbouring word
    extends; its period is the smallest that it has.  Returns doc_id, runs (a
    sorted list of start, length and period, in words) and collapsed (the words
    that no run repeats, joined by spaces), one row for each row of ``docs``,
    repeated or null ids included.  A null or empty text has no runs and
    collapses to an empty one.
    """
    fields = ("start", "length", "period")

    def collapse(batches):
        for batch in batches:
            known = batch.column("runs").to_pylist() if "runs" in batch.schema.names else None
            runs, collapsed = [], []
            for n, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").encode().split()
                if known is None:
                    found = [(start, end - start, period) for start, end, period in find_runs(word_numbers(words))]
                else:
                    found = [tuple(run[f] for f in fields) for run in known[n] or ()]
                runs.append([dict(zip(fields, run)) for run in found])
                collapsed.append(without_repeats(words, found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(runs, pa.list_(pa.struct([(f, pa.int64()) for f in fields]))),
                 pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # A text of so many characters has no more words than a tile.
    is_long = F.coalesce(F.length("text") >= 2 * tile, F.lit(False))
    schema = f"doc_id long, runs {RUNS}, collapsed string"
    return docs.filter(~is_long).mapInArrow(collapse, schema).unionAll(
        _long_texts(docs.filter(is_long), tile).mapInArrow(collapse, schema))
