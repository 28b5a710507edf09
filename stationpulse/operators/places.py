"""Reports by place: one row for all spellings of a place, and how each station
compares with its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationpulse.functions.text import caseless_key
from stationpulse.functions.timebuckets import hour_start


def place_report(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Readings, temperatures and alerts of each place, however it is spelled.

    Returns ``place, spellings, n_readings, min_temperature, max_temperature,
    n_alerts``.  Spellings that differ only in case, in composed or decomposed
    letters or in white space at the ends are one place, named by its most
    frequent spelling.  Rows are summed up by spelling first, so only the
    spellings are compared.  Rows without a location are left out.
    """
    written = (readings.select("location", "temperature", F.lit(1).alias("reading"))
               .unionByName(alerts.select("location", F.lit(0).alias("reading")), allowMissingColumns=True)
               .where("location IS NOT NULL")
               .groupBy("location")
               .agg(F.sum("reading").alias("n_readings"), F.min("temperature").alias("low"),
                    F.max("temperature").alias("high"), F.count("*").alias("n")))
    return (written.groupBy(caseless_key("location").alias("same"))
            .agg(F.min_by("location", F.struct(-F.col("n"), "location")).alias("place"),
                 F.sort_array(F.collect_list("location")).alias("spellings"),
                 F.sum("n_readings").alias("n_readings"), F.min("low").alias("min_temperature"),
                 F.max("high").alias("max_temperature"), F.sum(F.col("n") - F.col("n_readings")).alias("n_alerts"))
            .drop("same"))


def station_bias(readings: DataFrame) -> DataFrame:
    """How much higher each station reads than the others at its location.

    Returns ``station, n_hours, median_difference``: of each hour in which the
    station and another one reported a location, the difference of their mean
    temperatures is taken, and the median of these is rounded to 6 decimals.
    Stations that were always alone are left out, as are readings without a
    station or location.
    """
    hours = (readings.where("station IS NOT NULL AND location IS NOT NULL")
             .groupBy("location", hour_start(F.col("ts")).alias("hour"), "station")
             .agg(F.sum("temperature").alias("own"), F.count("*").alias("n")))
    there = Window.partitionBy("location", "hour")
    # Exact up to the division, so that an offset common to all cancels out.
    own, n, others, m = (F.col(c).cast("decimal(19,0)") for c in ("own", "n", "others", "n_others"))
    difference = (own * m - others * n).cast("double") / (n * m).cast("double")
    return (hours.withColumn("others", F.sum("own").over(there) - F.col("own"))
            .withColumn("n_others", F.sum("n").over(there) - F.col("n"))
            .where("n_others > 0")
            .groupBy("station")
            .agg(F.count("*").alias("n_hours"), F.round(F.percentile(difference, 0.5), 6).alias("median_difference")))
