"""Near-duplicate documents by fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from stationpulse.llm.components import components
from stationpulse.llm.storage import saved

#: Fingerprints with common blocks that are compared one by one; larger
#: groups are linked through the fingerprints between them.
COMPARED = 64

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote of the bits of all shingle hashes, repeats included.

    Only A-Z are lower-cased, and words end at ASCII white space.  A text with
    fewer words than a shingle counts as one shingle; one without any has
    fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), 0
    step = 1 << 16
    for at in range(0, max(1, len(words) - shingle_words + 1), step):
        part = words[at:at + step + shingle_words - 1]
        shingles = zip(*(part[n:] for n in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = b"".join(map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, shingles)))
        of_bytes = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += (np.bincount(of_bytes.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
        total += len(of_bytes)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (64 bits as a signed number) of whole texts."""
    def compute(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_bits``
    bits, an even number.

    ``prints`` has one column, ``fingerprint``, without repeats.  The 64 bits
    are split in ``max_bits`` + 2 blocks, so that close fingerprints share two
    of them at least, and those that share two are compared.  Where more than
    ``COMPARED`` share the same two blocks, each meets the others at the
    fingerprints half the distance away: two meet there exactly when they are
    close, and all that meet are linked to the smallest.  Every close pair is
    connected by the links, though not each by a link of its own.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be an even number")
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - (1 << int(lo))) for lo, hi in zip(edges, edges[1:])]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    mask = F.explode(F.array(*(F.struct(F.lit(n).alias("pair"), F.lit(m).alias("mask")) for n, m in enumerate(masks))))
    keyed = (prints.withColumn("m", mask)
             .select("fingerprint", F.col("m.pair").alias("pair"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("shared")))
    shared = keyed.groupBy("pair", "shared").agg(F.count("*").alias("size")).filter("size > 1")
    keyed = saved(keyed.join(shared, ["pair", "shared"]))
    few, many = keyed.filter(F.col("size") <= COMPARED), keyed.filter(F.col("size") > COMPARED)
    other = few.select("pair", "shared", F.col("fingerprint").alias("other"))
    compared = (few.join(other, ["pair", "shared"]).filter("fingerprint < other")
                .filter(_differing(F.col("fingerprint"), F.col("other")) <= max_bits).select("fingerprint", "other"))
    flips = [0]
    for n in range(1, max_bits // 2 + 1):
        flips += [_signed(sum(1 << b for b in bits)) for bits in combinations(range(64), n)]
    between = (many.select("fingerprint").distinct()
               .withColumn("between", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: f.bitwiseXOR(F.col("fingerprint"))))))
    least = between.groupBy("between").agg(F.min("fingerprint").alias("other"), F.count("*").alias("n")).filter("n > 1")
    met = between.join(least, "between").filter("fingerprint != other").select("fingerprint", "other")
    return compared.unionAll(met)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id of the group, one row for each row of ``docs``.  Null and empty
    texts have fingerprint 0 and form a group with all that are close to it.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    pairs = close_pairs(distinct.select("fingerprint"), max_bits)
    first = distinct.select("fingerprint", F.col("first").alias("a"))
    other = distinct.select(F.col("fingerprint").alias("other"), F.col("first").alias("b"))
    groups = components(pairs.join(first, "fingerprint").join(other, "other").select("a", "b"))
    group = distinct.join(groups, distinct["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(group, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
