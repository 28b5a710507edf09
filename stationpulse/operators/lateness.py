"""Late arrivals: messages whose event time lies far behind the stream.

A message is late when its timestamp is more than ``grace`` before the
greatest timestamp among messages of lower offset in the same topic
partition: the rows a stream with that much grace would drop.

The running maximum is a prefix scan over each partition's offsets.  One
window over a whole topic partition would put the partition, which may hold
a third of all rows, into one task.  Instead offsets are cut into blocks,
blocks into super-blocks, and the scan runs level by level:

1. per block, the greatest timestamp (a partial aggregate);
2. per super-block, the greatest timestamp, and an exclusive running
   maximum over the super-blocks of each partition;
3. an exclusive running maximum over the blocks of each super-block,
   combined with the super-block prefix;
4. an exclusive running maximum over the offsets of each block, combined
   with the block prefix.

Every window partition is bounded by the block size or the fan-out, never
by the size of a topic partition.  Exact copies share an offset and so do
not see each other.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import floor_div, micros

DEFAULT_GRACE = timedelta(hours=24)
BLOCK_OFFSETS = 1 << 14
BLOCKS_PER_SUPER = 1 << 12


def previous_max_timestamp(messages: DataFrame, block_offsets: int = BLOCK_OFFSETS,
                           blocks_per_super: int = BLOCKS_PER_SUPER) -> DataFrame:
    """Messages with ``prev_max_ts``: the greatest timestamp among rows of
    lower offset in the same topic and partition (null for the first)."""
    rows = _in_blocks(messages, block_offsets)
    keys = ["topic", "partition"]
    in_block = (Window.partitionBy(*keys, "block").orderBy("offset")
                .rangeBetween(Window.unboundedPreceding, -1))
    return (rows.join(_block_prefix(rows, blocks_per_super).drop("block_max"), [*keys, "block"], "left")
            .select(*keys, "offset", "ts",
                    F.greatest(F.col("before_block"), F.max("ts").over(in_block))
                    .alias("prev_max_ts")))


def _in_blocks(messages: DataFrame, block_offsets: int) -> DataFrame:
    return (messages
            .select("topic", "partition", "offset", F.col("timestamp").alias("ts"))
            .withColumn("block", floor_div(F.col("offset"), block_offsets)))


def _block_prefix(rows: DataFrame, blocks_per_super: int) -> DataFrame:
    """The greatest timestamp of each block, and of the blocks before it:
    ``topic, partition, block, block_max, before_block``."""
    keys = ["topic", "partition"]
    blocks = (rows.groupBy(*keys, "block").agg(F.max("ts").alias("block_max"))
              .withColumn("super", floor_div(F.col("block"), blocks_per_super)))
    supers = blocks.groupBy(*keys, "super").agg(F.max("block_max").alias("super_max"))
    before_super = supers.select(
        *keys, "super",
        F.max("super_max").over(Window.partitionBy(*keys).orderBy("super")
                                .rowsBetween(Window.unboundedPreceding, -1))
        .alias("before_super"))
    return (blocks
            .withColumn("before_in_super",
                        F.max("block_max").over(
                            Window.partitionBy(*keys, "super").orderBy("block")
                            .rowsBetween(Window.unboundedPreceding, -1)))
            .join(before_super, [*keys, "super"], "left")
            .select(*keys, "block", "block_max",
                    F.greatest("before_super", "before_in_super").alias("before_block")))


def late_rows_per_topic(*topics: DataFrame, grace: timedelta = DEFAULT_GRACE) -> DataFrame:
    """``topic, n_messages, n_late`` over the given message tables."""
    grace_us = micros(grace)
    counted = None
    for messages in topics:
        scanned = previous_max_timestamp(messages)
        late = (F.unix_micros("prev_max_ts") - F.unix_micros("ts")) > F.lit(grace_us)
        per_topic = (scanned.groupBy("topic")
                     .agg(F.count(F.lit(1)).alias("n_messages"),
                          F.count(F.when(late, 1)).alias("n_late")))
        counted = per_topic if counted is None else counted.unionByName(per_topic)
    return counted


def late_messages(messages: DataFrame, grace: timedelta = DEFAULT_GRACE) -> DataFrame:
    """The late messages of a topic, exact copies included.

    Only messages behind the greatest timestamp up to the end of their block can
    be late.  The others are left out where they are read, by a broadcast of one
    row for each block, so that few payloads are shuffled.
    """
    late = F.unix_micros("prev_max_ts") - F.unix_micros("ts") > micros(grace)
    latest = _block_prefix(_in_blocks(messages, BLOCK_OFFSETS), BLOCKS_PER_SUPER).select(
        F.col("topic").alias("of_topic"), F.col("partition").alias("of_partition"), "block",
        F.greatest("block_max", "before_block").alias("latest"))
    behind = messages.join(
        F.broadcast(latest),
        (F.col("topic") == F.col("of_topic")) & (F.col("partition") == F.col("of_partition"))
        & (floor_div(F.col("offset"), BLOCK_OFFSETS) == F.col("block"))
        & (F.unix_micros("latest") - F.unix_micros("timestamp") > micros(grace)), "left_semi")
    return behind.join(previous_max_timestamp(messages).where(late), ["topic", "partition", "offset"], "left_semi").select(*messages.columns)
