"""Writing decoded topics and messages as tables."""

from __future__ import annotations

import os

from stationpulse.plans import batch, feeds, ingest_tables
from stationpulse.sources.messages import table_path
from tests.compare import canonical, spark_rows


def test_ingested_table_splits_valid_and_rejects(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ingested_readings")
    ingest_tables.write_ingested_topic(spark, table_path(sf001, "reading_messages"), "readings", out)
    valid = ingest_tables.read_ingested_valid(spark, out, "readings")
    assert sorted(valid.columns) == sorted(batch.ingest_readings(spark, sf001).columns)
    assert canonical(spark_rows(valid.select(*batch.ingest_readings(spark, sf001).columns))) == \
        canonical(spark_rows(batch.ingest_readings(spark, sf001)))
    rejects = ingest_tables.read_ingested_rejects(spark, out)
    assert canonical(spark_rows(rejects)) == canonical(
        spark_rows(batch.reading_payload_rejects(spark, sf001)))


def test_alerts_ingested_table(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "ingested_alerts")
    ingest_tables.write_ingested_topic(spark, table_path(sf0001, "alert_messages"), "alerts", out)
    assert ingest_tables.read_ingested_valid(spark, out, "alerts").count() == batch.ingest_alerts(spark, sf0001).count()
    assert ingest_tables.read_ingested_rejects(spark, out).count() == \
        batch.alert_payload_rejects(spark, sf0001).count()


def test_feed_from_ingested_tables_equals_feed(spark, sf0001, scratch_dir):
    readings = os.path.join(scratch_dir, "feed_readings")
    alerts = os.path.join(scratch_dir, "feed_alerts")
    ingest_tables.write_ingested_topic(spark, table_path(sf0001, "reading_messages"), "readings",
                                       readings)
    ingest_tables.write_ingested_topic(spark, table_path(sf0001, "alert_messages"), "alerts",
                                       alerts)
    got = feeds.results_feed_from_ingested(spark, readings, alerts)
    assert canonical(spark_rows(got)) == canonical(spark_rows(feeds.results_feed(spark, sf0001)))
