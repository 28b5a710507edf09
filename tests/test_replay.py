"""Replays of stored topics to the continuous join, in slices of event time."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from stationpulse.plans import batch, streams
from stationpulse.schemas import MESSAGE_SCHEMA
from stationpulse.streaming import replay, stages

DAYS = 12


def write_topics(spark, folder):
    """An hourly reading and a red alert every six hours, made up for this test."""
    for table, value, hours in (("reading_messages", '{"temperature": 5, "location": "Beja"}', 1),
                                ("alert_messages", '{"type": "red", "location": "Beja"}', 6)):
        columns = {"key": F.lit("7").cast("binary"), "value": F.lit(value).cast("binary"), "topic": F.lit(table),
                   "partition": F.lit(0), "offset": F.col("id"),
                   "timestamp": F.timestamp_seconds(F.lit(19_700 * 86_400) + F.col("id") * hours * 3_600),
                   "timestampType": F.lit(0)}
        (spark.range(DAYS * 24 // hours).select(*(columns[name].alias(name) for name in MESSAGE_SCHEMA.fieldNames()))
         .write.parquet(f"{folder}/{table}.parquet"))


def test_join_never_holds_a_long_history(spark, tmp_path, monkeypatch):
    write_topics(spark, tmp_path)
    joins = []

    def start_pairs(*args, start=stages.start_pairs, **kwargs):
        joins.append(start(*args, **kwargs))
        return joins[-1]
    monkeypatch.setattr(stages, "start_pairs", start_pairs)
    # 28 messages a day: three days fit a slice.
    monkeypatch.setattr(streams, "SLICE_MESSAGES", 90 / spark.sparkContext.defaultParallelism)
    got = Counter(streams.stream_reading_alert_pairs(spark, str(tmp_path)).collect())
    assert got == Counter(batch.reading_alert_pairs(spark, str(tmp_path)).collect())
    # Each day has 24 readings and 4 alerts, each of which is held for two hours:
    # a slice has three days, and somewhat over one day of the one before is left.
    held = [progress["stateOperators"][0]["numRowsTotal"] for join in joins for progress in join.recentProgress
            if progress["stateOperators"]]
    assert max(held) <= 5 * (24 + 2 * 4)


def test_slices_hold_each_message_once(spark):
    times = [None, -1, 0, 86_399, 86_400, 3 * 86_400, 3 * 86_400 + 1, 3 * 86_400 + 2]
    topic = spark.createDataFrame([(t,) for t in times], "s long").select("s", F.timestamp_seconds("s").alias("timestamp"))
    pieces = [[row.s for row in topic.where(piece).orderBy("s").collect()]
              for piece in replay.time_slices([topic, topic], 4)]
    assert pieces == [[None, -1], [0, 86_399], [86_400], [3 * 86_400, 3 * 86_400 + 1, 3 * 86_400 + 2]]
    assert len(replay.time_slices([topic], 100)) == 1
