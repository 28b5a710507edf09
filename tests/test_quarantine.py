"""Replay of the quarantine, and corrections by late messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationpulse.operators import correlate, ingest
from stationpulse.plans import corrections, feeds, incidents, quarantine, tables
from stationpulse.sources.messages import read_messages, table_path
from tests.compare import canonical, spark_rows


def test_replay_recovers_what_only_has_further_fields(spark, tmp_path):
    values = ['{"temperature": "12", "firmware": {"a": [1]}}', '{"Temperature": 3, "location": 5}', '{"temperature": true, "x": 1}',
              '{"location": [], "x": 1}', '{"temperature": 1}', 'no json', None, '{"temperature": true}']
    messages = spark.createDataFrame(
        [(b"7", v and v.encode(), "station-readings", 0, n) for n, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long").withColumn("timestamp", F.lit("2024-03-01").cast("timestamp"))
    kept = quarantine.ReadingTables(spark, str(tmp_path))
    assert kept.readings().count() == kept.quarantine().count() == 0
    for part in messages.where("offset < 2"), messages, messages:
        kept.update(part)
        kept.replay()
    assert {r.offset: (r.station, r.temperature, r.location) for r in kept.recovered().collect()} == {0: ("7", 12, None), 1: ("7", 0, "5")}
    assert sorted(r.offset for r in kept.readings().collect()) == [0, 1, 4]
    assert sorted((r.offset, r.reason) for r in kept.quarantine().collect()) == [
        (2, "unknown_field"), (3, "unknown_field"), (5, "not_json"), (6, "not_json"), (7, "bad_temperature")]


def test_recovery_accounts_for_every_message_once(spark, sf0001, tmp_path):
    first = canonical(spark_rows(incidents.recovered_readings(spark, sf0001, str(tmp_path))))
    assert first and canonical(spark_rows(incidents.recovered_readings(spark, sf0001, str(tmp_path)))) == first
    kept = quarantine.ReadingTables(spark, str(tmp_path))
    messages = tables.reading_messages(spark, sf0001)
    assert kept.readings().count() == ingest.valid_readings(messages).count() + len(first)
    assert kept.readings().count() + kept.quarantine().count() == messages.count()


def test_corrections_are_the_results_that_late_messages_change(spark, sf0001, tmp_path):
    def results(readings, alerts):
        rows = feeds.pair_results(correlate.reading_alert_pairs(ingest.valid_readings(readings), ingest.valid_alerts(alerts)))
        return {tuple(r)[:3]: r.value for r in rows.collect()}

    def timely(messages):
        """Messages at most a day behind those of lower offset."""
        newest, kept = {}, []
        rows = messages.select("partition", "offset", F.unix_micros("timestamp").alias("at")).distinct().orderBy("partition", "offset").collect()
        for partition, offset, at in rows:
            if newest.get(partition, at) - at <= 86_400_000_000:
                kept.append((partition, offset))
            newest[partition] = max(at, newest.get(partition, at))
        return messages.join(spark.createDataFrame(kept, "partition int, offset long"), ["partition", "offset"], "left_semi")

    topics = [read_messages(spark, table_path(sf0001, name)) for name in ("reading_messages", "alert_messages")]
    before, after = results(*map(timely, topics)), results(*topics)
    want = {key: (before.get(key), value) for key, value in after.items() if before.get(key) != value}
    got = corrections.late_result_corrections(spark, sf0001, str(tmp_path / "feed")).collect()
    assert want and {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)
    assert spark.read.parquet(str(tmp_path / "feed")).count() == len(want)
