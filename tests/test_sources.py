"""Stored topics as sources, on made-up messages."""

from __future__ import annotations

import pytest

from stationpulse.plans import streams
from stationpulse.schemas import MESSAGE_SCHEMA
from stationpulse.sources.messages import stream_messages


def _messages(spark, number):
    rows = spark.range(number).selectExpr(
        "cast('7' as binary) key", "cast('{}' as binary) value", "'t' topic", "0 partition", "id offset",
        "timestamp'2024-03-01' timestamp", "0 timestampType")
    return spark.createDataFrame(rows.collect(), MESSAGE_SCHEMA)


@pytest.mark.parametrize("files", [1, 3])
def test_a_folder_table_streams_every_row(spark, tmp_path, files):
    path = f"{tmp_path}/reading_messages.parquet"
    _messages(spark, 30).repartition(files).write.parquet(path)
    query = stream_messages(spark, path).writeStream.format("memory").queryName(f"seen_{files}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"seen_{files}").count() == 30


def test_streams_of_an_empty_topic_are_empty(spark, tmp_path):
    for name in ("reading_messages", "alert_messages"):
        spark.createDataFrame([], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.readings_per_station_stream, streams.alerts_per_type_stream, streams.stream_late_data):
        assert job(spark, str(tmp_path)).count() == 0
