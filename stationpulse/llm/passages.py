"""Removal of passages that repeat within a corpus.

A passage repeats if a window of so many consecutive words starts in two
places.  Seeds are winnowed: among the short word sequences of a window, the
one with the smallest hash is its anchor, so copies of a window have the same
anchor.  Consecutive windows with one anchor form a segment.  Segments are
joined on their anchors.  Where all segments of an anchor are alike, they
repeat as a whole; where they differ, each is extended to both sides of the
anchor, window by window, as far as another one matches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F, types as T

from stationpulse.llm.storage import new_folder, saved_table

#: Words of an anchor.
ANCHOR_WORDS = 6

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < size:
        for n, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(2 * size, base, np.uint64)
            factors[0] = 1
            _powers[n] = np.multiply.accumulate(factors)
    return _powers[0][:size], _powers[1][:size]


class Words:
    """The words of a text, with a hash for any sequence of them."""

    def __init__(self, text: str | None) -> None:
        self.words = (text or "").encode().split()
        self.number = len(self.words)

    def index(self) -> None:
        """Hash the words; needed before ``hashes``."""
        powers, self.inverse = _power_tables(self.number + 1)
        each = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, self.words)), "<u8")
        self.upto = np.zeros(self.number + 1, np.uint64)
        np.cumsum(each * powers[:-1], out=self.upto[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences between these positions."""
        mixed = (self.upto[ends] - self.upto[starts]) * self.inverse[starts]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)


def segments(text: str | None, window: int) -> tuple[np.ndarray, ...]:
    """Segments of a text: hash of the anchor, hash of the segment, first
    window and number of windows."""
    words = Words(text)
    if words.number < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    words.index()
    starts = np.arange(words.number - ANCHOR_WORDS + 1)
    anchors = words.hashes(starts, starts + ANCHOR_WORDS)
    choice = sliding_window_view(anchors, window - ANCHOR_WORDS + 1).argmin(1)
    choice += np.arange(len(choice))
    first = np.flatnonzero(np.diff(choice, prepend=-1))
    number = np.diff(first, append=len(choice))
    content = words.hashes(first, first + number + window - 1) ^ (choice[first] - first).astype(np.uint64)
    return anchors[choice[first]].view(np.int64), content.view(np.int64), first, number


def _all_segments(docs: DataFrame, window: int) -> DataFrame:
    def find(batches):
        for batch in batches:
            found = [segments(t.as_py(), window) for t in batch.column("text")]
            ids = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids)), *(pa.array(c, pa.int64()) for c in columns[:2]),
                 *(pa.array(c, pa.int32()) for c in columns[2:])],
                names=["doc_id", "anchor", "segment", "first", "number"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, anchor long, segment long, first int, number int")


def _windows(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Hashes of all windows of the wanted segments: doc_id, start, hash."""
    def find(batches):
        for batch in batches:
            ids, starts, hashes = [], [], []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
                words = Words(text.as_py())
                words.index()
                at = np.concatenate([np.arange(s["first"], s["first"] + s["number"]) for s in spans.as_py()])
                ids.append(np.full(len(at), doc_id.as_py()))
                starts.append(at)
                hashes.append(words.hashes(at, at + window).view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(starts), pa.int32()),
                     pa.array(np.concatenate(hashes), pa.int64())], names=["doc_id", "start", "hash"])

    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "number")).alias("spans"))
    return (docs.select(F.col("doc_id").cast("long"), "text").join(by_doc, "doc_id")
            .mapInArrow(find, "doc_id long, start int, hash long"))


def _windows_without_id(docs: DataFrame, window: int) -> DataFrame:
    """Hashes of all windows of the texts without doc_id, whose segments can't
    be found again."""
    def find(batches):
        for batch in batches:
            for text in batch.column("text"):
                words = Words(text.as_py())
                if words.number >= window:
                    words.index()
                    at = np.arange(words.number - window + 1)
                    yield pa.RecordBatch.from_arrays([pa.array(words.hashes(at, at + window).view(np.int64))], names=["hash"])

    return docs.filter("doc_id IS NULL").select("text").mapInArrow(find, "hash long")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that also start elsewhere: doc_id, first, number."""
    spark = docs.sparkSession
    folder = new_folder(spark, "segments")
    _all_segments(docs, window).write.parquet(f"{folder}/all")
    found = spark.read.parquet(f"{folder}/all")
    shared = (found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("segment") == F.max("segment")).alias("alike"))
              .filter("n > 1").select("anchor", "alike"))
    # Saved tables on both sides let Spark divide an anchor with many rows.
    found.join(saved_table(shared, "anchors"), "anchor").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Of segments that differ, each kind is extended once; the kinds that
    # occur twice repeat as a whole.
    kinds = shared.filter("NOT alike").groupBy("anchor", "segment").agg(
        F.count("*").alias("n"), F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "first", "number"))).alias("one"))
    kinds.select("anchor", "segment", "n", "one.*").write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    copied = shared.filter("NOT alike").join(kinds.filter("n > 1").select("anchor", "segment"), ["anchor", "segment"])
    _windows(docs, kinds.filter("doc_id IS NOT NULL"), window).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    hashes = windows.select("hash").unionAll(_windows_without_id(docs, window))
    twice = saved_table(hashes.groupBy("hash").count().filter("count > 1").select("hash"), "windows")
    matched = windows.join(twice, "hash")
    return (shared.filter("alike").select("doc_id", "first", "number")
            .unionAll(copied.select("doc_id", "first", "number"))
            .unionAll(matched.select("doc_id", "start", F.lit(1))))


def cut_repeats(docs: DataFrame, window: int) -> DataFrame:
    """As ``without_repeats``, but with the whole row of ``docs`` in a column
    ``row`` instead of doc_id."""
    def remove(batches):
        for batch in batches:
            numbers, removed, texts = [], [], []
            for text, spans in zip(batch.column("row").field("text"), batch.column("spans")):
                words = Words(text.as_py()).words
                change = np.zeros(len(words) + 1, np.int32)
                if spans.is_valid:
                    first = spans.values.field("first").to_numpy()
                    np.add.at(change, first, 1)
                    np.add.at(change, first + spans.values.field("number").to_numpy() + window - 1, -1)
                keep = np.cumsum(change[:-1]) == 0
                left = words if keep.all() else [words[n] for n in np.flatnonzero(keep)]
                numbers.append(len(words))
                removed.append(len(words) - len(left))
                texts.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(numbers, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["row", "n_words", "n_removed", "kept"])

    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "number")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row")).join(spans, "doc_id", "left").select("row", "spans")
    counts = T.StructType.fromDDL("n_words long, n_removed long, kept string")
    return rows.mapInArrow(remove, T.StructType([rows.schema["row"], *counts]))


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word that lies in a window of ``window`` words which also
    starts anywhere else, in the same document or another.

    ``docs`` has ``doc_id``, which stands for one text, and ``text``; other
    columns are ignored.  Words end at ASCII white space.  Returns doc_id,
    n_words, n_removed and kept (the words left, joined by one space), one row
    for each row of ``docs``.  A null or short text loses nothing, nor does
    one without doc_id, though others lose what they share with it.
    """
    return cut_repeats(docs.select("doc_id", "text"), window).select("row.doc_id", "n_words", "n_removed", "kept")
