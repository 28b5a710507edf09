"""Ingest of stored topics into typed tables.

A stored topic is decoded once into a table partitioned by ``outcome``;
downstream jobs then read typed rows (with partition pruning on
``outcome=valid``) instead of parsing JSON again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import ingest
from stationpulse.schemas import ALERT_COLUMNS, READING_COLUMNS
from stationpulse.sources.messages import read_messages, table_path
from stationpulse.streaming.stages import INGESTED_ALERT_SCHEMA, INGESTED_READING_SCHEMA
from stationpulse.streaming.workspace import new_workspace

TOPICS = {"readings": "reading_messages", "alerts": "alert_messages"}
SCHEMAS = {"readings": (INGESTED_READING_SCHEMA, READING_COLUMNS), "alerts": (INGESTED_ALERT_SCHEMA, ALERT_COLUMNS)}


def write_ingested_topic(spark: SparkSession, messages_path: str, kind: str,
                         out_path: str) -> None:
    """Decode a stored topic and write it as one table partitioned by
    ``outcome``: ``outcome=valid`` holds the typed rows, the other
    partitions the rejects with their message text.  Each payload is parsed
    once and the input is scanned once.  ``kind`` is ``readings`` or
    ``alerts``."""
    messages = read_messages(spark, messages_path)
    if kind == "readings":
        decoded, columns = ingest.decode_readings(messages), READING_COLUMNS
    elif kind == "alerts":
        decoded, columns = ingest.decode_alerts(messages), ALERT_COLUMNS
    else:
        raise ValueError(f"unknown message kind {kind!r}")
    ingest.write_ingested(decoded, columns, out_path)


def ingested_valid(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Ingest a stored topic into a new table below the session's shared
    folder and return the valid rows of that table."""
    table = new_workspace(spark, "ingest").table(kind)
    write_ingested_topic(spark, table_path(tables_dir, TOPICS[kind]), kind, table)
    return read_ingested_valid(spark, table, kind)


def read_ingested_valid(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The valid rows of an ingested table (partition pruning on outcome)."""
    schema, columns = SCHEMAS[kind]
    return spark.read.schema(schema).parquet(path).where("outcome = 'valid'").select(*columns)


def read_ingested_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejects of an ingested table: ``partition, offset, key, value, reason``."""
    return (spark.read.parquet(path).where("outcome <> 'valid'")
            .selectExpr("partition", "offset", "key", "value", "outcome AS reason"))
