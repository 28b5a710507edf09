"""Jobs that keep clean tables of readings, list incidents and report on places.

Each decodes a topic once, into a table of typed rows below the session's
shared folder, and works on that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import incidents, places, running
from stationpulse.plans import tables
from stationpulse.plans.history import ReadingHistory
from stationpulse.plans.ingest_tables import ingested_valid
from stationpulse.plans.quarantine import ReadingTables
from stationpulse.streaming.workspace import new_workspace


def reading_history(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Bring the daily history of readings at ``history_path`` up to date with
    the reading topic, and return it: each reading once, however often it was
    sent.  Without a path, a new history is made below the shared folder."""
    history = ReadingHistory(spark, history_path or new_workspace(spark, "history").table("reading_history"))
    history.update(tables.reading_messages(spark, tables_dir))
    return history.read()


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of alerts by station, with the temperatures around them."""
    return incidents.alert_episodes(ingested_valid(spark, tables_dir, "alerts"), ingested_valid(spark, tables_dir, "readings"))


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of over a day without readings of a station, and its alerts then."""
    return incidents.station_outages(ingested_valid(spark, tables_dir, "readings"), ingested_valid(spark, tables_dir, "alerts"))


def station_location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of locations of each station, and the hours in which it switched."""
    return incidents.location_changes(ingested_valid(spark, tables_dir, "readings"))


def suspect_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that differ by over 50 from their location's median of the day.
    All readings are written to one table, partitioned by ``suspect``, so that
    other jobs can read the rest."""
    path = new_workspace(spark, "suspects").table("readings")
    judged = incidents.with_daily_median(ingested_valid(spark, tables_dir, "readings"))
    judged.write.partitionBy("suspect").parquet(path)
    return spark.read.schema(judged.schema).parquet(path).where("suspect").select(
        "station", "ts", "temperature", "location", "partition", "offset", "median_temperature")


def alerts_with_last_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with the last reading of their station, however old."""
    return running.with_last_reading(ingested_valid(spark, tables_dir, "alerts"), ingested_valid(spark, tables_dir, "readings"))


def red_alert_confirmation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Red alerts with the number of other stations that confirm them."""
    return running.red_alert_confirmation(ingested_valid(spark, tables_dir, "alerts"))


def place_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, temperatures and alerts of each place over all its spellings."""
    return places.place_report(tables.readings(spark, tables_dir), tables.alerts(spark, tables_dir))


def station_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median difference of each station from the others at its location."""
    return places.station_bias(tables.readings(spark, tables_dir))


def recovered_readings(spark: SparkSession, tables_dir: str, tables_path: str | None = None) -> DataFrame:
    """Replay the quarantine of the reading topic and return the readings that
    had been rejected only for unknown fields.  They join the typed readings at
    ``tables_path``, or in new tables below the shared folder; running this
    again adds nothing."""
    kept = ReadingTables(spark, tables_path or new_workspace(spark, "quarantine").table("readings"))
    kept.update(tables.reading_messages(spark, tables_dir))
    kept.replay()
    return kept.recovered()
