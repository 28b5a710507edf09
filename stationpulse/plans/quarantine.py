"""Typed readings and their quarantine as two tables, and the replay of
messages that were rejected only for fields that readings don't have.

    ingested-<id>/outcome=<valid or reason>/    new messages of an update, decoded
    replayed-<id>/outcome=<valid or reason>/    those with unknown fields, decoded again
    _ledger/readings.json                       the folders in use; the offsets done

Each step writes a new folder and then takes it into use with one ledger entry.
So a step that fails midway can be repeated, and nothing is added twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions.payload import UNKNOWN_FIELD, VALID
from stationpulse.operators import ingest
from stationpulse.plans.history import new_messages
from stationpulse.schemas import READING_COLUMNS
from stationpulse.streaming.ledger import Ledger
from stationpulse.streaming.stages import INGESTED_READING_SCHEMA


class ReadingTables:
    """The readings and the quarantine at ``path``; one job at a time may
    change them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = Ledger(spark, f"{self.path}/_ledger")

    def _entry(self) -> dict:
        return self.ledger.read("readings") or {"offsets": {}, "waiting": [], "settled": [], "replayed": []}

    def _write(self, decoded: DataFrame, step: str) -> str:
        folder = f"{self.path}/{step}-{uuid.uuid4().hex}"
        ingest.write_ingested(decoded, READING_COLUMNS, folder)
        return folder

    def _rows(self, folders: list[str]) -> DataFrame:
        rows = self.spark.createDataFrame([], INGESTED_READING_SCHEMA)
        for folder in folders:
            rows = rows.unionAll(self.spark.read.schema(INGESTED_READING_SCHEMA).parquet(folder))
        return rows

    def update(self, messages: DataFrame) -> None:
        """Decode the messages of the reading topic that are new."""
        entry = self._entry()
        new, reached = new_messages(messages, entry["offsets"])
        if reached:
            folder = self._write(ingest.decode_readings(new), "ingested")
            self.ledger.write("readings", entry | {
                "offsets": entry["offsets"] | reached, "waiting": [*entry["waiting"], folder]})

    def replay(self) -> None:
        """Decode messages with unknown fields again, without regard to these
        fields; each message is replayed once."""
        entry = self._entry()
        if not entry["waiting"]:
            return
        rejected = self._rows(entry["waiting"]).where(F.col("outcome") == UNKNOWN_FIELD)
        again = ingest.decode_readings(rejected.select(
            F.lit(None).cast("string").alias("topic"), "partition", "offset", F.col("ts").alias("timestamp"),
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")), allow_others=True)
        # What stays in quarantine keeps its reason.
        folder = self._write(again.withColumn(
            "outcome", F.when(F.col("outcome") == VALID, VALID).otherwise(UNKNOWN_FIELD)), "replayed")
        self.ledger.write("readings", entry | {
            "waiting": [], "settled": entry["settled"] + entry["waiting"], "replayed": [*entry["replayed"], folder]})

    def recovered(self) -> DataFrame:
        """The readings that replays have added."""
        return self._rows(self._entry()["replayed"]).where(F.col("outcome") == VALID).select(*READING_COLUMNS)

    def readings(self) -> DataFrame:
        """All valid readings, recovered ones included."""
        entry = self._entry()
        return (self._rows(entry["waiting"] + entry["settled"] + entry["replayed"])
                .where(F.col("outcome") == VALID).select(*READING_COLUMNS))

    def quarantine(self) -> DataFrame:
        """The messages still rejected: ``partition, offset, key, value, reason``."""
        entry = self._entry()
        left = (self._rows(entry["settled"]).where(F.col("outcome") != UNKNOWN_FIELD)
                .unionAll(self._rows(entry["waiting"] + entry["replayed"])))
        return left.where(F.col("outcome") != VALID).select("partition", "offset", "key", "value", F.col("outcome").alias("reason"))
