"""Token ids on disk in a compact byte-aligned form.

Documents are written in blocks.  A block replaces ids by their rank among its
own, the most frequent first, and a rank takes one to four bytes.  The number
of bytes stands apart from them: each control byte holds it for four ranks.  A
reader looks up the places of all bytes in a table by control byte, without a
loop over the ranks.

The files are Parquet with one row for each block.  Blocks and the documents
in them are in ascending order of doc_id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from stationpulse.llm.token_ids import encoder, share_definition

#: Ids after which a block ends; documents are never divided.
BLOCK_IDS = 2_000_000

BLOCKS = """shard int, block int, n_tokens long, doc_ids array<long>, sizes array<long>,
    ids binary, control binary, data binary"""

#: Bytes of each of the four ranks, by control byte.
WIDTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.int64) + 1


def to_bytes(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    four = np.zeros((-(-len(ranks) // 4), 4), np.uint8)
    four.ravel()[:len(ranks)] = codes
    control = (four << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    return control.tobytes(), data.tobytes()


def from_bytes(control: bytes, data: bytes, number: int) -> np.ndarray:
    """The ranks that ``to_bytes`` was given."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:number]
    starts = np.cumsum(widths) - widths
    source = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = source[starts].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(widths > byte)
        if not len(longer):
            break
        ranks[longer] |= source[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Tokenize whole documents and write them to ``folder``, which must not
    exist yet.

    Each document's ids end with ``end_id``; a null or empty text has that id
    alone.  A shard is a file, and its blocks are numbered from 0.  Each block
    has its documents, their numbers of ids, the id of each rank, and the
    control and data bytes.
    """
    shared = share_definition(docs.sparkSession, tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def block(number: int, shard: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        counts = np.bincount(ids)
        by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
        rank_of = np.zeros(len(counts), np.uint32)
        rank_of[by_rank] = np.arange(len(by_rank))
        row = (shard, number, len(ids), doc_ids, [len(t) // 4 for t in texts], by_rank.astype("<u4").tobytes(), *to_bytes(rank_of[ids]))
        types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *(pa.binary(),) * 3)
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(row, types)],
            names=["shard", "block", "n_tokens", "doc_ids", "sizes", "ids", "control", "data"])

    def write(batches):
        encode = encoder(shared).encode
        number, shard, size, doc_ids, texts = 0, 0, 0, [], []
        for batch in batches:
            for doc_id, text, shard in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("shard").to_pylist()):
                texts.append(encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block(number, shard, doc_ids, texts)
                    number, size, doc_ids, texts = number + 1, 0, [], []
        if texts:
            yield block(number, shard, doc_ids, texts)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .withColumn("shard", F.spark_partition_id()).mapInArrow(write, BLOCKS).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_token_files``' files: doc_id, shard, block, before (ids in
    the block before the document) and ids (little-endian unsigned 32-bit
    integers)."""
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], "<u4")[from_bytes(row["control"], row["data"], row["n_tokens"])]
                ends = np.cumsum(row["sizes"])
                before = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), *(pa.array([row[c]] * len(ends), pa.int32()) for c in ("shard", "block")),
                     pa.array(before, pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(before, ends)], pa.binary())],
                    names=["doc_id", "shard", "block", "before", "ids"])

    return spark.read.parquet(folder).mapInArrow(read, "doc_id long, shard int, block int, before long, ids binary")


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files back and give the place and checksum of each document:
    doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    blocks = spark.read.parquet(folder).select("shard", "block", "n_tokens")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("of_shards"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("of_blocks", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(shards, "shard").select(
        "shard", "block", (F.col("of_shards") + F.col("of_blocks")).alias("start"))
    rows = read_token_files(spark, folder).select(
        "doc_id", "shard", "block", "before", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return rows.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
