"""How jobs join readings with alerts: both sides are shuffled, so that the
alerts never have to fit into the memory of one process."""

from __future__ import annotations

import datetime as dt

import pytest

from stationpulse.operators import correlate, publish
from stationpulse.plans import batch, tables
from stationpulse.schemas import MESSAGE_SCHEMA

JOBS = {
    "hourly_avg_temperature_under_red_alert": batch.hourly_avg_temperature_under_red_alert,
    "hourly_max_temperature_per_alerted_location": batch.hourly_max_temperature_per_alerted_location,
    "hourly_min_temperature_per_red_alert_station": batch.hourly_min_temperature_per_red_alert_station,
    "min_temperature_per_red_alert_station": batch.min_temperature_per_red_alert_station,
    "min_temperature_under_red_alert": batch.min_temperature_under_red_alert,
    "publish_pairs": lambda spark, folder: publish.pair_messages_out(
        correlate.reading_alert_pairs(tables.readings(spark, folder), tables.alerts(spark, folder))),
    "reading_alert_pairs": batch.reading_alert_pairs,
    "reading_red_alert_pairs": batch.reading_red_alert_pairs,
    "hourly_red_alert_coverage": batch.hourly_red_alert_coverage,
    "pairs_per_alert_type": batch.pairs_per_alert_type,
}


@pytest.fixture(scope="module")
def topics(spark, tmp_path_factory):
    """One reading and one red alert, made up for this test."""
    folder = str(tmp_path_factory.mktemp("topics"))
    at = dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc)
    for table, value in ((tables.READING_MESSAGES, b'{"temperature": 5, "location": "Beja"}'),
                         (tables.ALERT_MESSAGES, b'{"type": "red", "location": "Beja"}')):
        row = {"key": b"7", "value": value, "topic": table, "partition": 0, "offset": 0,
               "timestamp": at, "timestampType": 0}
        (spark.createDataFrame([tuple(row[name] for name in MESSAGE_SCHEMA.fieldNames())], MESSAGE_SCHEMA)
         .write.parquet(f"{folder}/{table}.parquet"))
    return folder


@pytest.mark.parametrize("job", sorted(JOBS))
def test_alerts_are_not_broadcast(spark, topics, job, capsys):
    result = JOBS[job](spark, topics)
    assert result.count() == 1
    result.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [station" in plan
    assert "BroadcastHashJoin [station" not in plan
