"""Packing of tokenized documents into training sequences of fixed length.

Best-fit decreasing in bulk: pieces and gaps are kept in order of their size.
Each round takes the pieces of one length, sweeps the gaps upwards from the
smallest that fits, lets the rank of a piece among those of its length decide
which gap it gets, and files the gaps under their new sizes.  Pieces of one
length are interchangeable, so a round needs only their number: the rounds
run on one count for each length, and the pieces themselves are ranked and
placed in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stationpulse.llm.ranks import running_total
from stationpulse.llm.storage import saved, saved_table
from stationpulse.llm.token_ids import REMEMBERED, encoder, share_definition

#: Parts in which the pieces of one length are ranked.
PARTS = 256
#: Pieces that a task passes on together.
TOGETHER = 500

PIECES = "doc_id long, piece int, start long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int = 0, remembered: int = REMEMBERED) -> DataFrame:
    """Tokenize whole texts, end each document with ``end_id`` and cut those
    that are longer than ``length`` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before the
    piece) and ids (little-endian unsigned 32-bit integers).  A null or empty
    text is one piece that holds the end id alone.
    """
    shared = share_definition(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
            names=["doc_id", "piece", "start", "ids"])

    def cut(batches):
        encode, size = encoder(shared, remembered).encode, 4 * length
        for texts in batches:
            rows = []
            for doc_id, text in zip(texts.column("doc_id").to_pylist(), texts.column("text")):
                ids = encode(text.as_py()) + end
                rows += [(doc_id, n, at // 4, ids[at:at + size]) for n, at in enumerate(range(0, len(ids), size))]
                if len(rows) > TOGETHER:
                    yield batch(rows)
                    rows = []
            yield batch(rows)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Place so many pieces of each length.

    Returns runs for each length: the rank of the first piece, how many go to
    each sequence, the first sequence, and the offset in it.  The pieces of a
    run fill sequences in order of their rank.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: first sequence, number
    sizes: list[int] = []
    runs, sequences = {}, 0

    def file(size: int, first: int, number: int) -> None:
        if size and number:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank, placed = counts[length], 0, []
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = min(gap // length, left)
            full = min(number, left // each)
            placed.append((rank, each, first, capacity - gap))
            file(gap - each * length, first, full)
            file(gap, first + full, number - full)
            rank, left = rank + each * full, left - each * full
        runs[length] = placed
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces of ``length`` 1 to ``capacity``.

    ``pieces`` has doc_id, piece and length; rows may repeat, and each is
    placed on its own.  The pieces of a sequence lie behind one another from
    offset 0.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = pd.DataFrame([(length, *run) for length, placed in best_fit(counts, capacity).items() for run in placed],
                        columns=["length", "first", "each", "sequence", "offset"], dtype="int64")
    by_length = (spark.createDataFrame(runs, "length long, first long, each long, sequence long, offset long")
                 .groupBy(F.col("length").alias("_length"))
                 .agg(F.sort_array(F.collect_list(F.struct("first", "each", "sequence", "offset"))).alias("_runs")))
    ranked = running_total(pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS))),
                           ["length"], "_part", [F.col("doc_id"), F.col("piece")], F.lit(1), "_rank")
    run = F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_rank")), -1)
    return (ranked.join(F.broadcast(by_length), F.col("length") == F.col("_length"))
            .withColumn("_run", run).withColumn("_at", F.col("_rank") - F.col("_run.first"))
            .withColumn("sequence_id", F.col("_run.sequence") + F.floor(F.col("_at") / F.col("_run.each")))
            .withColumn("offset", F.col("_run.offset") + F.col("_at") % F.col("_run.each") * F.col("length"))
            .drop("_part", "_rank", "_length", "_runs", "_run", "_at"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences as
    best-fit finds.

    Returns doc_id, piece, start, length, ids_crc32 (checksum of the piece's
    ids as little-endian unsigned 32-bit integers), sequence_id and offset.
    """
    pieces = token_pieces(docs, tokenizer, capacity).select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"))
    return pack(saved(pieces), capacity)


def training_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, remembered: int = REMEMBERED) -> DataFrame:
    """Pack documents, and return their tokens with the places.

    As ``pack_documents``, with two more columns: copy (from 0, numbers the
    rows that repeat a doc_id) and ids (little-endian unsigned 32-bit integers).
    The ids of a sequence's rows, by offset, are the sequence to train on.
    """
    pieces = saved_table(
        token_pieces(docs, tokenizer, capacity, remembered=remembered).withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Rows follow the order of the documents, so all pieces of one get the same
    # number.  Rows without doc_id are no copies of each other.
    alone = F.when(F.col("doc_id").isNull(), F.col("row"))
    copies = Window.partitionBy("doc_id", "piece", alone).orderBy("row")
    sizes = pieces.select("row", "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"),
                          F.crc32("ids").alias("ids_crc32"), (F.row_number().over(copies) - 1).alias("copy"))
    return pack(saved(sizes), capacity).join(pieces.select("row", "ids"), "row").drop("row")
