"""Message tables: batch reads and streaming reads with an explicit schema.

A message table holds the rows a message-log source returns for one topic.
History lives as Parquet, either one file or a folder of files; the same
schema applies to a live topic read through Spark's Kafka source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationpulse.schemas import MESSAGE_SCHEMA


# Session setting: partitions over which the messages of a stored topic are
# dealt before they are decoded.
SPREAD = "spark.stationpulse.spread"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables (``<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, path: str, spread: int | None = None) -> DataFrame:
    """Batch read of a captured topic with the message schema.

    The explicit schema skips inference; column pruning and filters on
    ``partition``/``offset``/``timestamp`` reach the Parquet scan.

    The table is read as stored.  ``spread`` deals the messages by id over so
    many partitions first, at the price of a shuffle: it helps where a table
    is one large row group, which a single task would decode alone.  Jobs take
    it from the session setting ``spark.stationpulse.spread``.
    """
    spread = spread or int(spark.conf.get(SPREAD, "0"))
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return messages.repartition(spread, "partition", "offset") if spread else messages


def stream_messages(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a captured topic.

    ``path`` is a folder of Parquet files or a single Parquet file; new
    files dropped into the folder become new micro-batches.  A single file
    is streamed by watching its folder with a file-name filter.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "earliest", fail_on_data_loss: bool = True) -> DataFrame:
    """Streaming read of a live topic through Spark's Kafka source.

    Needs the ``spark-sql-kafka`` package on the classpath.  The source
    returns the same columns as a captured message table.  The query stops if
    the topic has lost messages that it has not read yet, unless
    ``fail_on_data_loss`` is false.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load()
            .select(*MESSAGE_SCHEMA.fieldNames()))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether the session's file system for ``path`` has a file there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(location) and system.getFileStatus(location).isFile()
