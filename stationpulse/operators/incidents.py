"""Episodes of alerts, outages of stations, changes of location and suspect
readings.

Rows of a station are first summed up by time bucket.  The buckets are no wider
than the gap that matters, so that no gap lies within one, and only the buckets
of a station, not its rows, are put in order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import bucket_index, hour_start, micros, utc_day


def _apart(earlier: Column, later: Column) -> Column:
    """Microseconds between two times."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def alert_episodes(alerts: DataFrame, readings: DataFrame, tolerance: timedelta = timedelta(hours=1)) -> DataFrame:
    """Merge alerts of a station that follow one another within ``tolerance``.

    Returns ``station, episode_start, episode_end, n_alerts, n_red_alerts``
    and, of the station's readings from ``tolerance`` before the episode to
    ``tolerance`` after it, ``n_readings, min_temperature, max_temperature``.
    Rows without a station are left out.
    """
    width = micros(tolerance)
    bursts = (alerts.where("station IS NOT NULL")
              .groupBy("station", bucket_index(F.col("ts"), width).alias("bucket"))
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("n"),
                   F.count_if(F.col("type").eqNullSafe("red")).alias("n_red")))
    in_order = Window.partitionBy("station").orderBy("bucket")
    starts = F.coalesce(_apart(F.lag("last").over(in_order), F.col("first")) > width, F.lit(True))
    episodes = (bursts.withColumn("starts", starts.cast("int"))
                .withColumn("episode", F.sum("starts").over(in_order))
                .groupBy("station", "episode")
                .agg(F.min("first").alias("episode_start"), F.max("last").alias("episode_end"),
                     F.sum("n").alias("n_alerts"), F.sum("n_red").alias("n_red_alerts"))
                .drop("episode"))

    spans = episodes.select(
        F.col("station").alias("of"), "episode_start", "episode_end",
        F.explode(F.sequence(bucket_index(F.col("episode_start"), width, -width),
                             bucket_index(F.col("episode_end"), width, width))).alias("bucket"))
    around = (readings.where("station IS NOT NULL")
              .select("station", "ts", "temperature", bucket_index(F.col("ts"), width).alias("at"))
              .join(spans, (F.col("station") == F.col("of")) & (F.col("at") == F.col("bucket"))
                    & (_apart(F.col("ts"), F.col("episode_start")) <= width)
                    & (_apart(F.col("episode_end"), F.col("ts")) <= width))
              .groupBy("station", "episode_start")
              .agg(F.count("*").alias("n_readings"), F.min("temperature").alias("min_temperature"),
                   F.max("temperature").alias("max_temperature")))
    return episodes.join(around, ["station", "episode_start"], "left").select(
        "station", "episode_start", "episode_end", "n_alerts", "n_red_alerts",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"), "min_temperature", "max_temperature")


def station_outages(readings: DataFrame, alerts: DataFrame, limit: timedelta = timedelta(days=1)) -> DataFrame:
    """Spans longer than ``limit`` in which a station sent no reading.

    Returns ``station, last_reading, next_reading, n_alerts``: the readings
    before and after the span, and the alerts that the station raised between
    them.  A station that is silent up to the latest reading of all has no
    ``next_reading``.  Rows without a station count for that latest time only.
    """
    width = micros(limit)
    active = (readings.groupBy("station", bucket_index(F.col("ts"), width).alias("bucket"))
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    latest = active.agg(F.max("last")).scalar()
    following = F.lead("first").over(Window.partitionBy("station").orderBy("bucket"))
    outages = (active.where("station IS NOT NULL")
               .select("station", F.col("last").alias("last_reading"), following.alias("next_reading"))
               .withColumn("latest", latest)
               .where(_apart(F.col("last_reading"), F.coalesce("next_reading", "latest")) > width)
               .drop("latest"))

    last_alert = alerts.agg(F.max("ts")).scalar()
    silent = (outages.withColumn("until", last_alert)
              .withColumn("until", F.greatest("last_reading", F.coalesce("next_reading", "until")))
              .select(F.col("station").alias("of"), "last_reading", "next_reading",
                      F.explode(F.sequence(bucket_index(F.col("last_reading"), width),
                                           bucket_index(F.col("until"), width))).alias("bucket")))
    raised = (alerts.select("station", "ts", bucket_index(F.col("ts"), width).alias("at"))
              .join(silent, (F.col("station") == F.col("of")) & (F.col("at") == F.col("bucket"))
                    & (F.col("ts") > F.col("last_reading"))
                    & (F.col("next_reading").isNull() | (F.col("ts") < F.col("next_reading"))))
              .groupBy("station", "last_reading").agg(F.count("*").alias("n_alerts")))
    return outages.join(raised, ["station", "last_reading"], "left").select(
        "station", "last_reading", "next_reading", F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"))


def location_changes(readings: DataFrame) -> DataFrame:
    """The hours in which a station's reported location switched.

    Returns ``station, n_locations, switch_hours`` for each station; readings
    are taken in order of time, partition and offset.  An hour has a switch if
    it has two locations, or another one than the station's hour before.
    Readings without a station or location are left out.
    """
    place = F.struct("ts", "partition", "offset")
    reported = (readings.where("station IS NOT NULL AND location IS NOT NULL")
                .groupBy("station", hour_start(F.col("ts")).alias("hour"), "location")
                .agg(F.min(place).alias("first"), F.max(place).alias("last")))
    hours = reported.groupBy("station", "hour").agg(
        F.count("*").alias("n"), F.min_by("location", "first").alias("first"), F.max_by("location", "last").alias("last"))
    before = F.lag("last").over(Window.partitionBy("station").orderBy("hour"))
    switched = (F.col("n") > 1) | F.coalesce(before != F.col("first"), F.lit(False))
    switches = (hours.withColumn("switched", switched).groupBy("station")
                .agg(F.sort_array(F.collect_list(F.when(F.col("switched"), F.col("hour")))).alias("switch_hours")))
    locations = reported.select("station", "location").distinct().groupBy("station").agg(F.count("*").alias("n_locations"))
    return locations.join(switches, "station").select("station", "n_locations", "switch_hours")


def with_daily_median(readings: DataFrame, limit: int = 50) -> DataFrame:
    """Add ``median_temperature``, of all readings of the same location and UTC
    day, and ``suspect``: whether a reading is more than ``limit`` away from
    it.  Readings without a location have no median and are never suspect."""
    days = readings.withColumn("day", utc_day(F.col("ts")))
    medians = (days.where("location IS NOT NULL").groupBy("location", "day")
               .agg(F.percentile("temperature", 0.5).alias("median_temperature")))
    far = F.abs(F.col("temperature") - F.col("median_temperature")) > limit
    return (days.join(medians, ["location", "day"], "left")
            .select(*readings.columns, "median_temperature", F.coalesce(far, F.lit(False)).alias("suspect")))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each reading once, with the number of messages that carried it:
    ``station, ts, temperature, location, n_messages``."""
    return readings.groupBy("station", "ts", "temperature", "location").agg(F.count("*").alias("n_messages"))
