"""Continuous jobs end with their batch results: the latest message per key
equals the batch query, rendered as text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationpulse.functions import text as X
from stationpulse.plans import batch, streams
from tests.compare import canonical, spark_rows


def _as_messages(df, key, value, window=False):
    cols = [F.col(key).cast("string").alias("key")]
    if window:
        cols.append(F.col("window_start"))
    return df.select(*cols, value.alias("value"))


CASES = {
    "readings_per_station_stream":
        ("readings_per_station", "station", lambda d: X.integer_text(d.n_readings), False),
    "readings_per_location_stream":
        ("readings_per_location", "location", lambda d: X.integer_text(d.n_readings), False),
    "temperature_range_per_station_stream":
        ("temperature_range_per_station_seeded", "station",
         lambda d: X.range_text(d.min_temperature, d.max_temperature), False),
    "temperature_range_per_location_stream":
        ("temperature_range_per_location_seeded", "location",
         lambda d: X.range_text(d.min_temperature, d.max_temperature), False),
    "alerts_per_station_stream":
        ("alerts_per_station", "station", lambda d: X.integer_text(d.n_alerts), False),
    "alerts_per_type_stream":
        ("alerts_per_type", "type", lambda d: X.integer_text(d.n_alerts), False),
    "avg_temperature_per_station_stream":
        ("avg_temperature_per_station", "station", lambda d: X.double_text(d.avg_temperature),
         False),
    "min_temperature_under_red_alert_stream":
        ("min_temperature_under_red_alert", "type", lambda d: X.integer_text(d.min_temperature),
         False),
    "hourly_max_temperature_per_alerted_location_stream":
        ("hourly_max_temperature_per_alerted_location", "location",
         lambda d: X.integer_text(d.max_temperature), True),
    "min_temperature_per_red_alert_station_stream":
        ("min_temperature_per_red_alert_station", "station",
         lambda d: X.integer_text(d.min_temperature), False),
    "hourly_avg_temperature_under_red_alert_stream":
        ("hourly_avg_temperature_under_red_alert", "type",
         lambda d: X.double_text(d.avg_temperature), True),
}


@pytest.mark.parametrize("job", sorted(CASES))
def test_stream_ends_with_batch_result(spark, sf0001, job):
    query, key, value, hourly = CASES[job]
    got = getattr(streams, job)(spark, sf0001)
    expected_df = getattr(batch, query)(spark, sf0001)
    expected = _as_messages(expected_df, key, value(expected_df), hourly)
    assert got.columns == expected.columns
    assert canonical(spark_rows(got)) == canonical(spark_rows(expected))


def test_stream_pairs_equal_batch_pairs(spark, sf0001):
    got = streams.stream_reading_alert_pairs(spark, sf0001)
    assert canonical(spark_rows(got)) == canonical(
        spark_rows(batch.reading_alert_pairs(spark, sf0001)))


def test_stream_late_data_one_batch_equals_full_count(spark, sf0001):
    got = streams.stream_late_data(spark, sf0001)
    expected = (batch.ingest_readings(spark, sf0001)
                .groupBy(F.window("ts", "1 hour").start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("n_readings")))
    assert canonical(spark_rows(got)) == canonical(spark_rows(expected))


def test_stream_resume_equals_uninterrupted_count(spark, sf0001):
    got = streams.stream_resume(spark, sf0001, runs=3)
    assert got.columns == ["station", "n_readings"]
    assert canonical(spark_rows(got)) == canonical(
        spark_rows(batch.readings_per_station(spark, sf0001)))


def test_deployed_jobs_run_side_by_side(spark, sf0001, tmp_path):
    import uuid
    from stationpulse.sources.messages import table_path
    from stationpulse.streaming.workspace import Workspace
    ws = Workspace(str(tmp_path / uuid.uuid4().hex))
    job = streams.ContinuousJob(
        spark, ws, {"readings": table_path(sf0001, "reading_messages"),
                    "alerts": table_path(sf0001, "alert_messages")},
        trigger={"processingTime": "1 second"})
    queries = streams.deploy(job)
    try:
        for query in queries:          # upstream first: each stage drains before the next
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    for name, (_, _, feed) in streams.PUBLISHED.items():
        got = job.latest(name, feed, hourly=name in streams.HOURLY)
        query, key, value, hourly = CASES[f"{name}_stream" if f"{name}_stream" in CASES
                                          else name.replace("_seeded", "") + "_stream"]
        expected_df = getattr(batch, query)(spark, sf0001)
        expected = _as_messages(expected_df, key, value(expected_df), hourly)
        assert canonical(spark_rows(got)) == canonical(spark_rows(expected)), name


@pytest.mark.parametrize("job", ["readings_per_location_stream",
                                 "hourly_avg_temperature_under_red_alert_stream"])
def test_stream_ends_with_batch_result_on_odd_tables(spark, job):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    query, key, value, hourly = CASES[job]
    got = getattr(streams, job)(spark, odd)
    expected_df = getattr(batch, query)(spark, odd)
    expected = _as_messages(expected_df, key, value(expected_df), hourly)
    assert canonical(spark_rows(got)) == canonical(spark_rows(expected))
