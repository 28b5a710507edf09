"""Correlation of readings with alerts: the red-alert filter and the
reading/alert interval join.

A *pair* is one reading and one alert of the same station whose times are
at most ``tolerance`` apart, both ends inclusive.  Every combination is a
pair: a reading near two alerts gives two pairs, and repeated messages
multiply.  A pair carries the station, the later of the two times (which
picks its hour downstream), the alert's type, and the reading's temperature
and location; the alert's location is not used.

Join strategy.  Equality on station alone would compare every reading of a
station with every alert of that station, which is quadratic in the
station's history, and one station may send a third of all readings.  The
join therefore adds a time bucket to the key.  With buckets of width
``2 * tolerance``, an alert's window ``[t - tol, t + tol]`` spans exactly
two consecutive buckets, so each alert is copied into those two buckets and
each reading looks only in its own bucket; every matching pair meets in
exactly one bucket.  The key ``(station, bucket)`` spreads a busy station
over as many keys as its history has buckets, each reading is compared with
at most four tolerances' worth of its station's alerts, and adaptive
execution splits any partition that is still skewed.  Both sides are shuffled
and merged: decoding makes Spark estimate the alerts at a small part of their
size, so left to itself it would broadcast all of them through the driver.
The time condition is stated on the timestamps themselves, so the same
join runs under Structured Streaming, where watermarks on both inputs bound
the join state; there, a salt takes the part of adaptive execution.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import bucket_index, micros

RED = "red"
DEFAULT_TOLERANCE = timedelta(hours=1)


def alerts_of_type(alerts: DataFrame, alert_type: str = RED) -> DataFrame:
    """Alerts whose type equals ``alert_type`` exactly: case-sensitive, no
    trimming, no Unicode folding.  A null type matches nothing."""
    return alerts.where(F.col("type") == F.lit(alert_type))


def red_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts whose type is exactly ``red``."""
    return alerts_of_type(alerts, RED)


def _interval(duration: timedelta) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(micros(duration) / 1_000_000))


def match(readings: DataFrame, alerts: DataFrame,
          tolerance: timedelta = DEFAULT_TOLERANCE,
          with_reading_id: bool = False, salts: int = 1, mark: str | None = None) -> DataFrame:
    """Pair each reading with every alert of its station within ``tolerance``.

    With ``salts`` over 1, readings are dealt by id over so many keys and
    alerts are copied to each of them.  This spreads what a busy station sends
    within one bucket; in batch jobs, adaptive execution does so by itself.

    Returns ``station, ts, type, temperature, location``; with
    ``with_reading_id`` also the reading's ``partition`` and ``offset``.
    ``mark`` names a boolean column of both sides; a pair has it set where its
    reading or its alert has.  Null stations never match.
    """
    reading_cols = ["station", "ts", "temperature", "location"]
    if with_reading_id:
        reading_cols += ["partition", "offset"]
    alert_cols = ["type"]
    if mark:
        reading_cols.append(mark)
        alert_cols.append(F.col(mark).alias("a_mark"))
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)) if salts > 1 else F.lit(0)
    r, a, condition = _bucketed(readings.select(*reading_cols, salt.cast("int").alias("salt")), alerts, tolerance, alert_cols)
    if salts > 1:
        a = a.withColumn("a_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        condition = condition & (r["salt"] == a["a_salt"])
    out = [r["station"], F.greatest(r["ts"], a["a_ts"]).alias("ts"), a["type"],
           r["temperature"], r["location"]]
    if with_reading_id:
        out += [r["partition"], r["offset"]]
    if mark:
        out.append((r[mark] | a["a_mark"]).alias(mark))
    return r.join(a.hint("merge"), condition, "inner").select(*out)


def _bucketed(readings: DataFrame, alerts: DataFrame, tolerance: timedelta,
              alert_cols: list[str | Column] | None = None):
    """The bucketed sides of the interval join and its condition."""
    width = 2 * micros(tolerance)
    tol = micros(tolerance)
    r = readings.where(F.col("station").isNotNull()).withColumn(
        "bucket", bucket_index(F.col("ts"), width))
    a = (alerts
         .where(F.col("station").isNotNull())
         .select(F.col("station").alias("a_station"), F.col("ts").alias("a_ts"),
                 *(alert_cols or []),
                 F.explode(F.array(bucket_index(F.col("ts"), width, -tol),
                                   bucket_index(F.col("ts"), width, tol)))
                 .alias("a_bucket")))
    window = _interval(tolerance)
    condition = ((r["station"] == a["a_station"])
                 & (r["bucket"] == a["a_bucket"])
                 & (a["a_ts"] >= r["ts"] - window)
                 & (a["a_ts"] <= r["ts"] + window))
    return r, a, condition


def readings_near_alerts(readings: DataFrame, alerts: DataFrame,
                         tolerance: timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """The readings that have at least one alert of their station within
    ``tolerance``, each reading row once however many alerts it has (a
    left semi join on the same bucketed key)."""
    r, a, condition = _bucketed(readings, alerts, tolerance)
    return r.join(a.hint("merge"), condition, "left_semi").drop("bucket")


def reading_alert_pairs(readings: DataFrame, alerts: DataFrame,
                        tolerance: timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """Readings paired with alerts of any type (null type included)."""
    return match(readings, alerts, tolerance)


def reading_red_alert_pairs(readings: DataFrame, alerts: DataFrame,
                            tolerance: timedelta = DEFAULT_TOLERANCE) -> DataFrame:
    """Readings paired with red alerts.  The type filter runs before the
    join, so only red alerts are shuffled."""
    return match(readings, red_alerts(alerts), tolerance)
