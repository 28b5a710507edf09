"""Replay of a captured topic as a sequence of arrivals.

A stored topic can be fed to a continuous job in slices, in arrival
order, to backfill it or to rehearse a restart: each released slice is
appended to the folder the job watches, as new files.

Topics that are joined are cut by event time instead, all at the same times.
The join then holds one slice and its grace period at a time, not the whole
history, and no message comes late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import MICROS_PER_DAY, bucket_index


def arrival_slices(messages: DataFrame, n: int) -> list[DataFrame]:
    """Cut a topic into ``n`` slices by offset within each topic partition.

    Slice ``i`` holds, in every partition, the ``i``-th n-th of its offset
    range, so slices follow arrival order.  The offset bounds are one row
    per topic partition, a number fixed by the topic's configuration, and
    are broadcast to the scan.
    """
    bounds = (messages.groupBy("topic", "partition")
              .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))
    span = F.col("hi") - F.col("lo") + F.lit(1)
    sliced = (messages.join(F.broadcast(bounds), ["topic", "partition"])
              .withColumn("slice", F.floor((F.col("offset") - F.col("lo")) * F.lit(n) / span)))
    columns = messages.columns
    return [sliced.where(F.col("slice") == i).select(*columns) for i in range(n)]


def time_slices(topics: list[DataFrame], messages: int) -> list[Column]:
    """Conditions that cut ``topics`` into slices of event time, oldest first.

    A slice has whole UTC days, as many as hold up to ``messages`` messages of
    all topics together, but at least one.  Messages without a time are in the
    first slice.  Only the number of messages of each day goes to the driver.
    """
    time = F.col("timestamp")
    days = [topic.where(time.isNotNull()).select(bucket_index(time, MICROS_PER_DAY).alias("day")) for topic in topics]
    starts, size = [], 0
    for day, n in sorted(reduce(DataFrame.unionByName, days).groupBy("day").count().collect()):
        if size and size + n > messages:
            starts.append(F.timestamp_micros(F.lit(day * MICROS_PER_DAY)))
            size = 0
        size += n
    if not starts:
        return [F.lit(True)]
    between = [(time >= start) & (time < end) for start, end in zip(starts, starts[1:])]
    return [time.isNull() | (time < starts[0]), *between, time >= starts[-1]]


def release(slice_df: DataFrame, inbox: str) -> None:
    """Append one slice to the folder a job watches."""
    slice_df.write.mode("append").parquet(inbox)
