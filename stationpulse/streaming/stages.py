"""The stages of a continuous job: ingest, pairs and published aggregates."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stationpulse.functions import payload as P
from stationpulse.operators import correlate as C
from stationpulse.operators import ingest
from stationpulse.operators.tap import tap_outcomes, tap_rows
from stationpulse.schemas import (
    ALERT_COLUMNS,
    ALERT_SCHEMA,
    PAIR_SCHEMA,
    READING_COLUMNS,
    READING_SCHEMA,
)
from stationpulse.streaming.feed import FEED_SCHEMA, Feed, checkpoint_id

GRACE = timedelta(hours=24)
LATEST_STATE = {"spark.sql.streaming.maxBatchesToRetainInMemory": "1"}

_MESSAGE_TEXT = [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
                 T.StructField("outcome", T.StringType())]
INGESTED_READING_SCHEMA = T.StructType(READING_SCHEMA.fields + _MESSAGE_TEXT)
INGESTED_ALERT_SCHEMA = T.StructType(ALERT_SCHEMA.fields + _MESSAGE_TEXT)


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings that a query started meanwhile keeps; they are
    restored afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start stateful queries with ``partitions`` state partitions.

    A stateful query fixes its number of state partitions at its first
    start (from ``spark.sql.shuffle.partitions``) and keeps it in its
    checkpoint for good; size it for the largest state the job will hold.
    The session setting is restored once the query has started.
    """
    with _settings(spark, {} if partitions is None else {"spark.sql.shuffle.partitions": str(partitions)}):
        yield


def start_ingest(messages: DataFrame, kind: str, table_path: str, checkpoint: str,
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Decode a message stream into the ingested table at ``table_path``.

    ``kind`` is ``readings`` or ``alerts``.  Invalid messages never stop
    the job: they land in the reject partitions of the same table.
    """
    if kind == "readings":
        decoded, columns = ingest.decode_readings(messages), READING_COLUMNS
    elif kind == "alerts":
        decoded, columns = ingest.decode_alerts(messages), ALERT_COLUMNS
    else:
        raise ValueError(f"unknown message kind {kind!r}")
    decoded = tap_outcomes(decoded, f"ingest_{kind}")
    writer = (ingest.ingested_table(decoded, columns).writeStream
              .format("parquet").partitionBy("outcome")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start(table_path)


def read_ingested(spark: SparkSession, table_path: str, kind: str,
                  valid: bool = True) -> DataFrame:
    """Stream the valid rows (or the rejects) of an ingested table.

    The file source reads the sink's commit log, so it sees whole
    micro-batches only, each once.
    """
    schema = INGESTED_READING_SCHEMA if kind == "readings" else INGESTED_ALERT_SCHEMA
    columns = READING_COLUMNS if kind == "readings" else ALERT_COLUMNS
    rows = spark.readStream.schema(schema).parquet(table_path)
    if valid:
        return rows.where(F.col("outcome") == P.VALID).select(*columns)
    return rows.where(F.col("outcome") != P.VALID).select(
        "partition", "offset", "key", "value", F.col("outcome").alias("reason"))


def start_pairs(readings: DataFrame, alerts: DataFrame, table_path: str, checkpoint: str,
                trigger: dict | None = None, grace: timedelta = GRACE,
                tolerance: timedelta = C.DEFAULT_TOLERANCE, salts: int = 1) -> StreamingQuery:
    """Join reading and alert streams within ``tolerance`` and append the
    pairs to ``table_path``.

    Both inputs carry a watermark ``grace`` behind their latest event
    time.  Unmatched rows wait that long for late partners; the join's time
    condition then lets Spark evict them, so state stays bounded by the
    grace period instead of growing with history.  ``salts`` spreads a busy
    station over so many state partitions; it must stay the same for the life
    of a checkpoint, as the state is kept by it.

    A state store in memory keeps only the latest version of the state.  By
    default it also keeps the one before, with all rows that were just evicted.
    """
    delay = f"{int(grace.total_seconds())} seconds"
    pairs = C.match(readings.withWatermark("ts", delay), alerts.withWatermark("ts", delay),
                    tolerance, salts=salts)
    pairs = tap_rows(pairs, "pairs")
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    with _settings(pairs.sparkSession, LATEST_STATE):
        return _with_trigger(writer, trigger).start(table_path)


def read_pairs(spark: SparkSession, table_path: str) -> DataFrame:
    """Stream the pairs table."""
    return spark.readStream.schema(PAIR_SCHEMA).parquet(table_path)


def start_changelog(results: DataFrame, feed: Feed, query: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregate in update mode and publish every changed
    ``key, value[, window_start]`` row to the feed under the name ``query``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        feed.publish(query, checkpoint_id(feed.spark, checkpoint), batch, batch_id)

    writer = (results.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process all input and stop;
    re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def start_text_log(lines: DataFrame, path: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Append a stream of ``line`` strings to text files through the
    exactly-once file sink (audit logs)."""
    writer = (lines.select("line").writeStream.format("text").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _with_trigger(writer, trigger).start(path)


def start_archive(spark: SparkSession, feed_path: str, archive_path: str, checkpoint: str,
                  trigger: dict | None = None, echo: bool = True) -> StreamingQuery:
    """Follow a results feed and append each new message to text files as
    ``<key> => <value>``; with ``echo``, each task also prints its lines to
    its log.

    The feed is read as a file stream, so a message is archived when its
    micro-batch folder appears.  A feed batch that failed midway rewrites its
    folder with new file names, so archiving is at-least-once.
    """
    from stationpulse.operators.publish import archive_lines
    from stationpulse.sinks.files import append_text

    schema = T.StructType(FEED_SCHEMA.fields + [T.StructField("query", T.StringType())])
    feed = spark.readStream.schema(schema).parquet(feed_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_text(archive_lines(batch), archive_path, echo)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()
