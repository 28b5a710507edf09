"""Mixing of sources to target weights by a low-discrepancy schedule.

Multiples of the golden ratio, taken modulo 1, fall evenly on the unit
interval.  The interval is divided among the sources by their targets, and
each point in turn gives a slot of the mix to the source it falls on.  The
words of a source, shuffled by document and repeated as often as its target
asks, are cut into as many blocks of equal size as it has slots; its n-th slot
takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stationpulse.llm.ranks import running_total
from stationpulse.llm.storage import saved, saved_table
from stationpulse.llm.text import WORD

#: The golden ratio's fraction as a part of 2^31; odd, so that the first 2^31
#: points all differ.
STEP, POINTS = 1327217885, 1 << 31
#: Slots in which ranks are counted together.
CHUNK = 1 << 16
#: Parts in which the documents of a source are shuffled.
PARTS = 1024
#: Equal parts of the unit interval in which points meet their sources.
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Divide the corpus's words among its sources by weight.

    Sources in code point order, null last, take the weights in turn.  None
    gets more than ``most`` times its own words; what it leaves goes to the
    others by weight.  Returns source, source_no, source_size and target.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(in_order) - 1)
               .withColumn("weight", weight.cast("double")).withColumn("cap", F.lit(float(most)) * F.col("source_size")))
    # In order of cap by weight: what the sources before leave when full, by
    # weight of the rest.  It rises while sources are full and falls after.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, all_rows = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(all_rows))
            .withColumn("target", F.least("cap", F.col("_level") * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """Deal slots to sources: slot, source_no and rank among its slots.

    A source whose target is too small for a point of its own gets one slot
    after all others.
    """
    spark = targets.sparkSession
    upto = F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy())
    ranges = (targets.filter("target >= 1").withColumn("hi", upto)
              .withColumn("lo", F.coalesce(F.lag("hi").over(Window.orderBy("source_no")), F.lit(0.0)))
              .withColumn("hi", F.when(F.lead("hi").over(Window.orderBy("source_no")).isNull(), 1.0).otherwise(F.col("hi"))))
    by_cell = ranges.select("source_no", "lo", "hi", F.explode(F.sequence(
        F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1)))).alias("cell"))
    point = (F.col("slot") % POINTS * STEP % POINTS) / F.lit(float(POINTS))
    dealt = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * CELLS)).join(by_cell, "cell")
             .filter("lo <= point AND point < hi").select("slot", "source_no"))
    ranked = running_total(dealt.withColumn("chunk", F.floor(F.col("slot") / CHUNK)),
                           ["source_no"], "chunk", [F.col("slot")], F.lit(1), "rank").drop("chunk")
    missed = ranges.join(dealt, "source_no", "left_anti").select(
        (F.lit(slots) + F.col("source_no")).alias("slot"), "source_no", F.lit(0).cast("long").alias("rank"))
    return saved(ranked.select("slot", "source_no", "rank").unionAll(missed))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, slot_words: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Mix whole documents to the targets of their sources.

    ``docs`` has doc_id, text and source; other columns are ignored.  Returns
    two tables.  The first has a row for each row of ``docs``: row (its place
    in its source), doc_id, source, size (words), source_size and target (of
    its source).  The second lists the mix in order of slot: slot, source_no,
    row, doc_id, copy (from 0), start (first word taken) and words.

    A null text has no words, and null is a source of its own.  Documents
    without words and an empty table add nothing to the mix.  The same table
    always gives the same mix.
    """
    sizes = saved(docs.select(F.col("doc_id").cast("long"), "source",
                              F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = saved_table(source_targets(sizes, weights, most), "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = schedule(targets, -(-total // slot_words))
    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    shuffle = F.xxhash64("doc_id", F.lit(17))
    placed = saved(running_total(
        placed.withColumn("part", F.pmod(shuffle, F.lit(PARTS))), ["source_no"], "part",
        [shuffle, F.col("doc_id"), F.col("size")], F.col("size"), "row").drop("part"))

    # Places are words of the source's own repeated text, up to its target.
    whole = F.floor("target")
    blocks = saved_table(slots.groupBy("source_no").agg(F.count("*").alias("blocks")), "mix-blocks")
    copies = (placed.filter("size > 0 AND target >= 1").join(blocks, "source_no")
              .withColumn("whole", whole).withColumn("each", F.col("whole") / F.col("blocks"))
              .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("lo", F.col("row") + F.col("copy") * F.col("source_size"))
              .withColumn("hi", F.least(F.col("lo") + F.col("size"), "whole")).filter("lo < hi"))

    def bound(rank):
        return F.when(rank >= F.col("blocks"), F.col("whole")).otherwise(F.ceil(rank * F.col("each")))

    cut = (copies.withColumn("rank", F.explode(F.sequence(
                F.greatest(F.floor(F.col("lo") / F.col("each")) - 1, F.lit(0)),
                F.least(F.floor(F.col("hi") / F.col("each")) + 1, F.col("blocks") - 1))))
           .withColumn("from", F.greatest("lo", bound(F.col("rank"))))
           .withColumn("words", F.least("hi", bound(F.col("rank") + 1)) - F.col("from")).filter("words > 0"))
    mixed = cut.join(slots, ["source_no", "rank"]).select(
        "slot", "source_no", "row", "doc_id", "copy", (F.col("from") - F.col("lo")).alias("start"), "words")
    return placed, mixed


def words_taken(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """How many words of each document a mix takes, repeats counted: doc_id,
    size, source_size, target and taken."""
    taken = mixed.groupBy("source_no", "row").agg(F.sum("words").alias("taken"))
    with_words = placed.filter("size > 0").join(taken, ["source_no", "row"], "left")
    without = placed.filter("size = 0").withColumn("taken", F.lit(None).cast("long"))
    return with_words.unionByName(without).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a mix, with all columns of ``docs``.

    A document has a row for each time that the mix takes it; where its source
    ends within it, the text of that row is the words taken, joined by one
    space.  ``settings`` are those of ``mix``.  doc_id stands for one text;
    rows without doc_id or words aren't in the mix.
    """
    placed, mixed = mix(docs, **settings)
    copies = (mixed.groupBy("source_no", "row", "doc_id", "copy").agg(F.sum("words").alias("_words"))
              .join(placed.select("source_no", "row", "doc_id", "size"), ["source_no", "row", "doc_id"])
              .select(F.col("doc_id").alias("_id"), "_words", F.col("size").alias("_size")))
    words, size = copies["_words"], copies["_size"]
    cut = F.array_join(F.slice(F.regexp_extract_all(docs["text"], F.lit(WORD), F.lit(0)), 1, words.cast("int")), " ")
    text = F.when(words < size, cut).otherwise(docs["text"]).alias("text")
    return docs.join(copies, docs["doc_id"] == copies["_id"]).select(*(text if c == "text" else docs[c] for c in docs.columns))
