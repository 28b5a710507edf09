"""Running aggregates over time, and what they answer: the last reading before
an alert, and how many stations raise alerts at once.

One window over all rows of a key would put a busy key into one task.  Rows are
therefore cut by hour: a window runs within each hour of a key, and a second
one, over a single row for each hour, carries the result of the hours before.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import MICROS_PER_HOUR, bucket_index, floor_div, micros
from stationpulse.operators.correlate import DEFAULT_TOLERANCE, red_alerts


def running(rows: DataFrame, key: str, value: str, aggregate: Callable[[str], Column]) -> DataFrame:
    """Add ``within`` and ``before``: the aggregate of ``value`` over the rows
    of the same key and hour up to and including each row's time, and over the
    key's earlier hours.  Each is null where it has no value.

    ``rows`` has the time in microseconds as ``at``; rows without a key are lost.
    """
    hours = rows.withColumn("hour", floor_div(F.col("at"), MICROS_PER_HOUR))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (hours.groupBy(key, "hour").agg(aggregate(value).alias("total"))
              .select(key, "hour", aggregate("total").over(earlier).alias("before")))
    so_far = Window.partitionBy(key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return hours.withColumn("within", aggregate(value).over(so_far)).join(before, [key, "hour"]).drop("hour")


def with_last_reading(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Alerts with the last reading that their station had taken by then.

    Adds ``reading_ts, temperature, reading_location``.  Of readings with the
    same time, the one with the greatest partition and offset counts.  All
    three are null for an alert without a station or an earlier reading.
    """
    taken = readings.select(
        "station", F.unix_micros("ts").alias("at"),
        F.struct("ts", "partition", "offset", "temperature", "location").alias("reading"))
    raised = alerts.where("station IS NOT NULL").select(
        "station", F.unix_micros("ts").alias("at"), F.struct(*alerts.columns).alias("alert"))
    last = F.coalesce("within", "before")
    found = (running(taken.where("station IS NOT NULL").unionByName(raised, allowMissingColumns=True), "station", "reading", F.max)
             .where("alert IS NOT NULL")
             .select("alert.*", last["ts"].alias("reading_ts"), last["temperature"].alias("temperature"),
                     last["location"].alias("reading_location")))
    return found.unionByName(alerts.where("station IS NULL"), allowMissingColumns=True)


def red_alert_confirmation(alerts: DataFrame, tolerance: timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """Red alerts with ``n_other_stations``: how many other stations raised one
    at the same location within ``tolerance``, both ends inclusive.

    A station counts from ``tolerance`` before its alerts until ``tolerance``
    after them.  The times at which the number of such stations changes are
    summed up in order, so no two alerts are paired.  Alerts without a station
    are not counted, and those without a location have no others.
    """
    reds = red_alerts(alerts).select("station", "ts", "location", "partition", "offset")
    tol = micros(tolerance)
    # Alerts of a station within two tolerances overlap and count as one stretch.
    stretches = (reds.where("station IS NOT NULL AND location IS NOT NULL")
                 .groupBy("location", "station", bucket_index(F.col("ts"), 2 * tol).alias("bucket"))
                 .agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("ts")).alias("last")))
    in_order = Window.partitionBy("location", "station").orderBy("bucket")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > 2 * tol, F.lit(True))
    ends = F.coalesce(F.lead("first").over(in_order) - F.col("last") > 2 * tol, F.lit(True))
    changes = (stretches.withColumn("starts", starts).withColumn("ends", ends)
               .select("location", F.inline(F.array(
                   F.struct((F.col("first") - tol).alias("at"), F.col("starts").cast("long").alias("change")),
                   F.struct((F.col("last") + tol + 1).alias("at"), (-F.col("ends").cast("long")).alias("change")))))
               .where("change <> 0"))
    asked = reds.where("location IS NOT NULL").select(
        "location", F.unix_micros("ts").alias("at"), F.lit(0).cast("long").alias("change"),
        F.struct("station", "ts", "partition", "offset").alias("alert"))
    stations = F.col("within") + F.coalesce("before", F.lit(0))
    itself = F.col("alert.station").isNotNull().cast("long")
    counted = (running(changes.unionByName(asked, allowMissingColumns=True), "location", "change", F.sum)
               .where("alert IS NOT NULL")
               .select("alert.station", "alert.ts", "location", "alert.partition", "alert.offset",
                       (stations - itself).alias("n_other_stations")))
    return counted.unionAll(reds.where("location IS NULL").withColumn("n_other_stations", F.lit(0).cast("long")))
