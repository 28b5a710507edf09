"""The publishing jobs: the results feed agrees with the individual
queries, published messages decode back to their input, and archive and
audit lines have the published form."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stationpulse.functions import text as X
from stationpulse.operators import ingest
from stationpulse.plans import batch, feeds
from tests.compare import canonical, spark_rows


def _rendered(spark, tables_dir, query):
    df = getattr(batch, query)(spark, tables_dir)
    cols = df.columns
    key = cols[0]
    window = F.col("window_start") if "window_start" in cols else F.lit(None).cast("timestamp")
    metric = cols[-1]
    if metric == "max_temperature" and "min_temperature" in cols:
        value = X.range_text(F.col("min_temperature"), F.col("max_temperature"))
    elif metric.startswith("avg"):
        value = X.double_text(F.col(metric))
    else:
        value = X.integer_text(F.col(metric))
    return df.select(F.lit(query).alias("query"), F.col(key).cast("string").alias("key"),
                     window.alias("window_start"), value.alias("value"))


def test_results_feed_equals_each_query_rendered(spark, sf001):
    feed = feeds.results_feed(spark, sf001)
    assert feed.columns == feeds.FEED_COLUMNS
    expected = None
    for query in feeds.FEED_QUERIES:
        part = _rendered(spark, sf001, query)
        expected = part if expected is None else expected.unionByName(part)
    assert canonical(spark_rows(feed)) == canonical(spark_rows(expected))
    queries = {r[0] for r in feed.select("query").distinct().collect()}
    assert queries == set(feeds.FEED_QUERIES)


def test_results_feed_text_forms(spark, sf001):
    feed = feeds.results_feed(spark, sf001)
    ranges = feed.where(F.col("query").endswith("_seeded")).select("value").collect()
    assert ranges and all(r.value.startswith(" Min:") and " Max:" in r.value for r in ranges)
    means = feed.where(F.col("query").startswith("avg")).select("value").collect()
    assert means and all("." in r.value for r in means)
    red = feed.where(F.col("query") == "min_temperature_under_red_alert").collect()
    assert len(red) == 1 and red[0].key == "red" and red[0].window_start is None


def test_published_readings_decode_back(spark, sf001):
    readings = batch.ingest_readings(spark, sf001)
    published = feeds.publish_readings(spark, sf001)
    as_messages = published.select(F.col("key").cast("binary").alias("key"),
                                   F.col("value").cast("binary").alias("value"),
                                   F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                   F.lit(0).cast("long").alias("offset"),
                                   F.current_timestamp().alias("timestamp"))
    decoded = ingest.decode_readings(as_messages)
    assert decoded.where(F.col("outcome") != "valid").count() == 0
    back = decoded.select("station", "temperature", "location")
    assert canonical(spark_rows(back)) == canonical(
        spark_rows(readings.select("station", "temperature", "location")))


def test_published_alerts_decode_back(spark, sf001):
    alerts = batch.ingest_alerts(spark, sf001)
    published = feeds.publish_alerts(spark, sf001)
    sample = published.where(F.col("value").contains("null")).limit(1).collect()
    assert sample and sample[0].value.startswith('{"type":')
    as_messages = published.select(F.col("key").cast("binary").alias("key"),
                                   F.col("value").cast("binary").alias("value"),
                                   F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                                   F.lit(0).cast("long").alias("offset"),
                                   F.current_timestamp().alias("timestamp"))
    back = ingest.valid_alerts(as_messages).select("station", "type", "location")
    assert canonical(spark_rows(back)) == canonical(
        spark_rows(alerts.select("station", "type", "location")))


def test_published_pairs_field_order(spark, sf0001):
    pairs = feeds.publish_pairs(spark, sf0001)
    assert pairs.columns == ["key", "value", "ts"]
    row = pairs.first()
    assert row.value.startswith('{"type":') and '"temperature":' in row.value
    assert row.value.index('"temperature"') < row.value.index('"location"')
    assert pairs.count() == batch.reading_alert_pairs(spark, sf0001).count()


def test_archive_line_prints_null(spark):
    # Rendered on a tiny made-up frame: a null value prints as "null".
    df = spark.createDataFrame([("red", None), (None, "4")], "key string, value string")
    got = sorted(r.line for r in df.select(X.archive_line(F.col("key"), F.col("value"))
                                          .alias("line")).collect())
    assert got == ["null => 4", "red => null"]
