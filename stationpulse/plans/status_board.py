"""A live board of stations: the newest reading and the newest alert of each.

Both topics are ingested as streams, with invalid messages set aside.  One
running aggregate keeps the newest message of each kind by event time, so it
doesn't matter in which order messages arrive or how late.  Its state has one
row for each station.  Every change is published as a JSON text under the
station's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.plans.streams import TOPIC_TABLES, ContinuousJob
from stationpulse.sources.messages import table_path
from stationpulse.streaming.stages import run_to_end
from stationpulse.streaming.workspace import new_workspace

STATUS = "station_status"
STATUS_SCHEMA = "last_reading timestamp, temperature int, location string, last_alert timestamp, alert_type string"
# Times are kept to the microsecond.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def newest_messages(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each station's status as ``key, value`` messages.  Of messages with the
    same time, the one with the greatest partition and offset is the newest.
    Messages without a station are left out."""
    both = (readings.select("station", F.struct("ts", "partition", "offset", "temperature", "location").alias("reading"))
            .unionByName(alerts.select("station", F.struct("ts", "partition", "offset", "type").alias("alert")), allowMissingColumns=True))
    newest = both.where("station IS NOT NULL").groupBy("station").agg(F.max("reading").alias("r"), F.max("alert").alias("a"))
    status = F.struct(F.col("r.ts").alias("last_reading"), "r.temperature", "r.location",
                      F.col("a.ts").alias("last_alert"), F.col("a.type").alias("alert_type"))
    return newest.select(F.col("station").alias("key"), F.to_json(status, JSON_OPTIONS).alias("value"))


def update_board(job: ContinuousJob) -> DataFrame:
    """Take in what has arrived on both topics, publish the stations that
    changed, and return the board.  Calling it again on the same workspace
    goes on from there."""
    for query in [job.ingest(kind) for kind in TOPIC_TABLES]:
        run_to_end(query)
    run_to_end(job.publish(STATUS, newest_messages(job.valid("readings"), job.valid("alerts")), feed=STATUS))
    status = F.from_json("value", STATUS_SCHEMA, JSON_OPTIONS)
    return job.latest(STATUS, feed=STATUS).select(F.col("key").alias("station"), F.inline(F.array(status)))


def station_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The board after both stored topics have been read as streams."""
    sources = {kind: table_path(tables_dir, table) for kind, table in TOPIC_TABLES.items()}
    return update_board(ContinuousJob(spark, new_workspace(spark, STATUS), sources,
                                      state_partitions=spark.sparkContext.defaultParallelism))
