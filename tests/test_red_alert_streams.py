"""Continuous jobs that need red alerts only neither join nor hold any others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationpulse.plans import streams
from stationpulse.schemas import MESSAGE_SCHEMA
from stationpulse.streaming.workspace import Workspace

JOBS = {
    "hourly_avg_temperature_under_red_alert": (streams.hourly_avg_temperature_under_red_alert_stream, "5.0"),
    "min_temperature_per_red_alert_station": (streams.min_temperature_per_red_alert_station_stream, "5"),
    "min_temperature_under_red_alert": (streams.min_temperature_under_red_alert_stream, "5"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_other_alerts_are_not_joined(spark, tmp_path, monkeypatch, name):
    values = {"reading": ['{"temperature": 5}'], "alert": ['{"type": "red"}', '{"type": "green"}']}  # made up for this test
    for kind, texts in values.items():
        columns = {"key": F.lit("7").cast("binary"), "value": F.array(*map(F.lit, texts))[F.col("id").cast("int")].cast("binary"),
                   "topic": F.lit(kind), "partition": F.lit(0), "offset": F.col("id"),
                   "timestamp": F.timestamp_seconds(F.lit(1_700_000_000)), "timestampType": F.lit(0)}
        (spark.range(len(texts)).select(*(columns[c].alias(c) for c in MESSAGE_SCHEMA.fieldNames()))
         .write.parquet(f"{tmp_path}/{kind}_messages.parquet"))
    space = Workspace(f"{tmp_path}/space")
    monkeypatch.setattr(streams, "new_workspace", lambda *_: space)

    job, value = JOBS[name]
    assert [row["value"] for row in job(spark, str(tmp_path)).collect()] == [value]
    assert [row["type"] for row in spark.read.parquet(space.table("pairs")).collect()] == ["red"]
