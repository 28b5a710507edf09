"""Ranks and running totals of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_total(df: DataFrame, group: list[str], block: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add the total of ``value`` over the rows that come before each row.

    Rows of one group are ordered by ``block``, then by ``order``.  Only the
    rows of one block meet in a task; across blocks, one total for each block
    is added up.  Blocks must therefore cut large groups into even parts.
    Neither ``group`` nor ``block`` may be null.
    """
    keys = [*group, block]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return ranked.join(before, keys).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")
