"""Rendering of typed rows and results into the message and text forms
they are published in: keyed JSON messages, key/value result messages,
archive lines and audit lines.  All rendering is built-in column
expressions; strings appear only here, at the edge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.functions import text as X


def reading_messages_out(readings: DataFrame) -> DataFrame:
    """Readings as messages: ``key`` = station, ``value`` =
    ``{"temperature":<int>,"location":<text or null>}``."""
    return readings.select(
        F.col("station").alias("key"),
        X.json_object(("temperature", F.col("temperature")),
                      ("location", F.col("location"))).alias("value"))


def alert_messages_out(alerts: DataFrame) -> DataFrame:
    """Alerts as messages: ``key`` = station, ``value`` =
    ``{"type":<text or null>,"location":<text or null>}``."""
    return alerts.select(
        F.col("station").alias("key"),
        X.json_object(("type", F.col("type")), ("location", F.col("location"))).alias("value"))


def pair_messages_out(pairs: DataFrame) -> DataFrame:
    """Pairs as messages: ``key`` = station, ``value`` =
    ``{"type":..,"temperature":..,"location":..}``, and the pair time ``ts``."""
    return pairs.select(
        F.col("station").alias("key"),
        X.json_object(("type", F.col("type")), ("temperature", F.col("temperature")),
                      ("location", F.col("location"))).alias("value"),
        "ts")


def count_messages(result: DataFrame, key: str, count: str) -> DataFrame:
    """``key, value`` with the count as decimal text."""
    return result.select(F.col(key).alias("key"), X.integer_text(F.col(count)).alias("value"))


def range_messages(result: DataFrame, key: str) -> DataFrame:
    """``key, value`` with the range as ``' Min:<min> Max:<max>'``."""
    return result.select(F.col(key).alias("key"),
                         X.range_text(F.col("min_temperature"), F.col("max_temperature"))
                         .alias("value"))


def mean_messages(result: DataFrame, key: str, mean: str = "avg_temperature") -> DataFrame:
    """``key, value`` with the mean as the Java text of a double."""
    return result.select(F.col(key).alias("key"), X.double_text(F.col(mean)).alias("value"))


def archive_lines(feed: DataFrame) -> DataFrame:
    """``line`` = ``<key> => <value>`` for every feed row."""
    return feed.select(X.archive_line(F.col("key"), F.col("value")).alias("line"))


def reading_audit_lines(readings: DataFrame) -> DataFrame:
    """``line`` = ``Key: <station> Temperature: <t> Location: <location>``."""
    return readings.select(
        X.reading_audit_line(F.col("station"), F.col("temperature"), F.col("location"))
        .alias("line"))


def alert_audit_lines(alerts: DataFrame) -> DataFrame:
    """``line`` = ``Key: <station> type: <type> Location: <location>``."""
    return alerts.select(
        X.alert_audit_line(F.col("station"), F.col("type"), F.col("location")).alias("line"))
