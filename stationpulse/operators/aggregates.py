"""Aggregates over readings, alerts and reading/alert pairs.

Each function drops rows whose grouping key is null and groups on exact
text (case, spaces and Unicode form all count).  Every aggregate is
decomposable (count, min, max, sum/count), so Spark computes a partial
aggregate in each task before the shuffle: a station that sends a third of
all readings reaches the exchange as one row per task, not as its raw rows.

Hourly results group on epoch-aligned UTC windows ``[start, start + 1 h)``
through ``window()``, which also lets the same code run on streams with a
watermark.  The functions accept batch or streaming input, except
``daily_temperature_per_station`` and ``station_summary`` (batch only).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import utc_day
from stationpulse.operators.correlate import RED

HOUR = "1 hour"

# Starting values of the seeded range folds: the minimum starts at 999 (per
# station) or 9999 (per location) and the maximum at 0, so a seeded range
# never reports a maximum below 0 nor a minimum above its starting value.
STATION_RANGE_SEED = (999, 0)
LOCATION_RANGE_SEED = (9999, 0)


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _hour(ts: str = "ts") -> Column:
    return F.window(ts, HOUR)


def count_per(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(_count(name))


def readings_per_station(readings: DataFrame) -> DataFrame:
    """``station, n_readings``."""
    return count_per(readings, "station", "n_readings")


def readings_per_location(readings: DataFrame) -> DataFrame:
    """``location, n_readings``; readings of any station, a null one included."""
    return count_per(readings, "location", "n_readings")


def alerts_per_station(alerts: DataFrame) -> DataFrame:
    """``station, n_alerts``; alerts of any type, a null one included."""
    return count_per(alerts, "station", "n_alerts")


def alerts_per_type(alerts: DataFrame) -> DataFrame:
    """``type, n_alerts``; alerts of any station, a null one included."""
    return count_per(alerts, "type", "n_alerts")


def temperature_range(readings: DataFrame, key: str,
                      seed: tuple[int, int] | None = None) -> DataFrame:
    """``key, min_temperature, max_temperature`` per non-null key.

    With ``seed = (low, high)`` the minimum is capped at ``low`` and the
    maximum raised to at least ``high``, as a fold from those starting
    values gives.
    """
    low = F.min("temperature")
    high = F.max("temperature")
    if seed is not None:
        low = F.least(low, F.lit(seed[0]))
        high = F.greatest(high, F.lit(seed[1]))
    return (readings.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(low.cast("int").alias("min_temperature"),
                 high.cast("int").alias("max_temperature")))


def temperature_range_per_station(readings: DataFrame, seeded: bool = False) -> DataFrame:
    """``station, min_temperature, max_temperature``; true extremes, or the
    seeded form with starting values 999 and 0."""
    return temperature_range(readings, "station", STATION_RANGE_SEED if seeded else None)


def temperature_range_per_location(readings: DataFrame, seeded: bool = False) -> DataFrame:
    """``location, min_temperature, max_temperature``; true extremes, or the
    seeded form with starting values 9999 and 0."""
    return temperature_range(readings, "location", LOCATION_RANGE_SEED if seeded else None)


def avg_temperature_per_station(readings: DataFrame) -> DataFrame:
    """``station, avg_temperature``: exact 64-bit sum over count, as a double."""
    return (readings.where(F.col("station").isNotNull())
            .groupBy("station")
            .agg(F.avg("temperature").alias("avg_temperature")))


def min_temperature_per_type(pairs: DataFrame) -> DataFrame:
    """``type, min_temperature`` over pairs; no row for a type without pairs.

    Fed red pairs, this is the single lowest temperature near any red
    alert, keyed ``red``, or no row at all when nothing matched.
    """
    return (pairs.where(F.col("type").isNotNull())
            .groupBy("type")
            .agg(F.min("temperature").alias("min_temperature")))


def hourly_max_temperature_per_location(pairs: DataFrame) -> DataFrame:
    """``location, window_start, max_temperature`` over pairs, by the pair's
    hour (the later of the reading and alert times)."""
    return (pairs.where(F.col("location").isNotNull())
            .groupBy("location", _hour().alias("window"))
            .agg(F.max("temperature").alias("max_temperature"))
            .select("location", F.col("window.start").alias("window_start"),
                    "max_temperature"))


def min_temperature_per_station(pairs: DataFrame) -> DataFrame:
    """``station, min_temperature`` over pairs."""
    return (pairs.where(F.col("station").isNotNull())
            .groupBy("station")
            .agg(F.min("temperature").alias("min_temperature")))


def hourly_min_temperature_per_station(pairs: DataFrame) -> DataFrame:
    """``station, window_start, min_temperature`` over pairs, by pair hour."""
    return (pairs.where(F.col("station").isNotNull())
            .groupBy("station", _hour().alias("window"))
            .agg(F.min("temperature").alias("min_temperature"))
            .select("station", F.col("window.start").alias("window_start"),
                    "min_temperature"))


def hourly_avg_temperature_per_type(pairs: DataFrame) -> DataFrame:
    """``type, window_start, avg_temperature`` over pairs, all stations
    together.  Each pair weighs once, so a reading near two alerts counts
    twice."""
    return (pairs.where(F.col("type").isNotNull())
            .groupBy("type", _hour().alias("window"))
            .agg(F.avg("temperature").alias("avg_temperature"))
            .select("type", F.col("window.start").alias("window_start"),
                    "avg_temperature"))


def pairs_per_alert_type(pairs_with_ids: DataFrame) -> DataFrame:
    """``type, n_pairs, n_readings`` from pairs carrying the reading's
    ``partition`` and ``offset``; ``n_readings`` counts distinct readings.

    The distinct count is planned as two aggregations: first per (type,
    partition, offset), spread over all tasks by the reading id, then per
    type with partial counts.
    """
    per_reading = (pairs_with_ids.where(F.col("type").isNotNull())
                   .groupBy("type", "partition", "offset")
                   .agg(_count("n")))
    return (per_reading.groupBy("type")
            .agg(F.sum("n").alias("n_pairs"), _count("n_readings")))


def hourly_readings_per_station(readings: DataFrame) -> DataFrame:
    """``station, window_start, n_readings`` by reading hour."""
    return (readings.where(F.col("station").isNotNull())
            .groupBy("station", _hour().alias("window"))
            .agg(_count("n_readings"))
            .select("station", F.col("window.start").alias("window_start"), "n_readings"))


def hourly_alerts_per_type(alerts: DataFrame) -> DataFrame:
    """``type, window_start, n_alerts`` by alert hour."""
    return (alerts.where(F.col("type").isNotNull())
            .groupBy("type", _hour().alias("window"))
            .agg(_count("n_alerts"))
            .select("type", F.col("window.start").alias("window_start"), "n_alerts"))


def hourly_temperature_range_per_location(readings: DataFrame) -> DataFrame:
    """``location, window_start, min_temperature, max_temperature``."""
    return (readings.where(F.col("location").isNotNull())
            .groupBy("location", _hour().alias("window"))
            .agg(F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"))
            .select("location", F.col("window.start").alias("window_start"),
                    "min_temperature", "max_temperature"))


def daily_temperature_per_station(readings: DataFrame) -> DataFrame:
    """``station, day, n_readings, avg_temperature, min_temperature,
    max_temperature`` per station and UTC day."""
    return (readings.where(F.col("station").isNotNull())
            .groupBy("station", utc_day(F.col("ts")).alias("day"))
            .agg(_count("n_readings"),
                 F.avg("temperature").alias("avg_temperature"),
                 F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature")))


def station_summary(readings: DataFrame, alerts: DataFrame,
                    alert_type: str = RED) -> DataFrame:
    """One row per station with readings or alerts: ``station, n_readings,
    min_temperature, max_temperature, avg_temperature, n_alerts,
    n_red_alerts``.

    Both sides are aggregated per station before they meet, and both
    aggregates come out hash-partitioned by station, so the full outer
    join adds no further shuffle.
    """
    per_reading = (readings.where(F.col("station").isNotNull())
                   .groupBy("station")
                   .agg(_count("n_readings"),
                        F.min("temperature").alias("min_temperature"),
                        F.max("temperature").alias("max_temperature"),
                        F.avg("temperature").alias("avg_temperature")))
    per_alert = (alerts.where(F.col("station").isNotNull())
                 .groupBy("station")
                 .agg(_count("n_alerts"),
                      F.count(F.when(F.col("type") == F.lit(alert_type), 1))
                      .alias("n_red_alerts")))
    joined = per_reading.join(per_alert, "station", "full_outer")
    return joined.select(
        "station", "n_readings", "min_temperature", "max_temperature", "avg_temperature",
        F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"),
        F.coalesce("n_red_alerts", F.lit(0)).cast("bigint").alias("n_red_alerts"))


def hourly_alert_coverage(readings: DataFrame, covered: DataFrame) -> DataFrame:
    """``window_start, n_readings, n_near_alert, share`` per reading hour:
    all valid readings, those in ``covered`` (readings near an alert), and
    the share covered.  Both sides are counted per hour before they meet,
    so the join is over one row per hour."""
    def per_hour(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy(_hour().alias("window"))
                .agg(_count(name))
                .select(F.col("window.start").alias("window_start"), name))
    total = per_hour(readings, "n_readings")
    near = per_hour(covered, "n_near_alert")
    joined = total.join(near, "window_start", "left")
    n_near = F.coalesce(F.col("n_near_alert"), F.lit(0)).cast("bigint")
    return joined.select("window_start", "n_readings", n_near.alias("n_near_alert"),
                         (n_near / F.col("n_readings")).alias("share"))
