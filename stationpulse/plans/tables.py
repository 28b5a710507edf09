"""Access to the input tables of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import ingest
from stationpulse.sources.messages import read_messages, table_path

READING_MESSAGES = "reading_messages"
ALERT_MESSAGES = "alert_messages"
COUNTRIES = "countries"


def reading_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured reading topic."""
    return read_messages(spark, table_path(tables_dir, READING_MESSAGES))


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The captured alert topic."""
    return read_messages(spark, table_path(tables_dir, ALERT_MESSAGES))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed readings decoded from the reading topic."""
    return ingest.valid_readings(reading_messages(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed alerts decoded from the alert topic."""
    return ingest.valid_alerts(alert_messages(spark, tables_dir))
