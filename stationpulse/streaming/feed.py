"""A feed of changed results that several continuous jobs publish to.

Below the feed's folder, each micro-batch of a job's messages has a folder of
its own, and the ledger says which of them are complete.  After some batches a
job's latest messages are written together, so that the current result is read
from that table and few newer batches, however long the job has run.

    query=<job>/batch_id=<n>/    messages of one micro-batch
    _latest/<job>/<n>/           the latest message of each key, up to batch n
    _ledger/<job>.json           the batches and the table that count
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationpulse.streaming.ledger import Ledger, read_text

#: Batches after which the latest messages of a job are brought together.
BATCHES = 20

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


class Feed:
    """The feed at ``path``.  With ``kafka`` (options of Spark's Kafka sink,
    e.g. ``kafka.bootstrap.servers`` and ``topic``) its messages also go to a
    live topic."""

    def __init__(self, spark: SparkSession, path: str, kafka: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kafka = kafka
        self.ledger = Ledger(spark, f"{self.path}/_ledger")

    def publish(self, query: str, run: str, batch: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch of ``key, value[, window_start]`` rows.

        ``run`` names the checkpoint that batches are counted in.  A batch that
        the ledger has is not published again; one that failed midway replaces
        its own files.  A job that starts anew on a fresh checkpoint replaces
        its former results.  Only a live topic can get a batch twice, if the
        job stops between sending it and noting it.
        """
        entry = self.ledger.read(query)
        if entry is None or entry["run"] != run:
            entry = {"run": run, "latest": None, "batches": [], "last": -1}
        if batch_id <= entry["last"]:
            # Computed all the same, as that commits the state of the aggregate.
            batch.write.format("noop").mode("overwrite").save()
            return
        window = F.col("window_start") if "window_start" in batch.columns else F.lit(None)
        messages = batch.select(F.col("key").cast("string"), window.cast("timestamp").alias("window_start"),
                                F.col("value").cast("string"))
        target = f"{self.path}/query={query}/batch_id={batch_id}"
        messages.write.mode("overwrite").parquet(target)
        if self.kafka:
            stored = batch.sparkSession.read.schema(messages.schema).parquet(target)
            stored.select("key", "value").write.format("kafka").options(**self.kafka).save()
        entry["batches"].append(batch_id)
        entry["last"] = batch_id
        if len(entry["batches"]) >= BATCHES:
            latest = f"{self.path}/_latest/{query}/{run}-{batch_id}"
            self._latest(query, entry).write.mode("overwrite").parquet(latest)
            entry.update(latest=latest, batches=[])
        self.ledger.write(query, entry)

    def _latest(self, query: str, entry: dict) -> DataFrame:
        """The latest message of each key and hour, with its batch."""
        base = f"{self.path}/query={query}"
        parts = []
        if entry["batches"]:
            parts.append(self.spark.read.schema(FEED_SCHEMA).option("basePath", base).parquet(
                *(f"{base}/batch_id={n}" for n in entry["batches"])))
        if entry["latest"]:
            parts.append(self.spark.read.schema(FEED_SCHEMA).parquet(entry["latest"]))
        messages = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return messages.groupBy("key", "window_start").agg(
            F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id"))

    def latest(self, query: str) -> DataFrame:
        """The current result of a job: ``key, window_start, value``, with a
        null window unless the result is by hour; no rows before its first."""
        entry = self.ledger.read(query)
        if entry is None:
            return self.spark.createDataFrame([], FEED_SCHEMA).drop("batch_id")
        return self._latest(query, entry).drop("batch_id")


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the streaming query of a checkpoint."""
    return json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]
