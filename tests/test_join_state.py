"""State of the continuous join with readings dealt over several keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationpulse.plans import streams
from stationpulse.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA
from stationpulse.streaming import stages


def test_salted_join_drops_old_state(spark, tmp_path):
    def rows(day, kind, schema, number):
        hour = F.timestamp_seconds(F.lit(1_700_000_000 + day * 86_400) + F.col("id"))
        third = F.col("id").cast("int") if kind == "readings" else F.lit("red")
        (spark.range(number).select(F.lit("7"), hour, third, F.lit("Beja"), F.lit(0), "id").toDF(*schema.fieldNames())
         .write.mode("append").parquet(f"{tmp_path}/{kind}"))

    held = []
    for day in (0, 4, 8):
        rows(day, "readings", READING_SCHEMA, 100)
        rows(day, "alerts", ALERT_SCHEMA, 10)
        streams = [spark.readStream.schema(schema).parquet(f"{tmp_path}/{kind}")
                   for kind, schema in (("readings", READING_SCHEMA), ("alerts", ALERT_SCHEMA))]
        with stages.state_partitions(spark, 3):
            query = stages.start_pairs(*streams, f"{tmp_path}/pairs", f"{tmp_path}/checkpoint", salts=4)
        stages.run_to_end(query)
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert spark.read.parquet(f"{tmp_path}/pairs").count() == 3 * 100 * 10
    # A day's 100 readings and 10 alerts, each alert for two hours and four salts.
    assert held == [180, 180, 180]


def test_replay_of_stored_topics_holds_alerts_only_for_their_hours(spark, tmp_path):
    for kind, value in (("reading", '{"temperature": 5}'), ("alert", '{"type": "red"}')):  # made up for this test
        columns = {"key": F.lit("7").cast("binary"), "value": F.lit(value).cast("binary"), "topic": F.lit(kind),
                   "partition": F.lit(0), "offset": F.col("id"), "timestamp": F.timestamp_seconds(F.lit(1_700_000_000)),
                   "timestampType": F.lit(0)}
        (spark.range(1).select(*(columns[name].alias(name) for name in MESSAGE_SCHEMA.fieldNames()))
         .write.parquet(f"{tmp_path}/{kind}_messages.parquet"))
    job = streams._job(spark, str(tmp_path), "join_state")
    streams._ingest_both(job)
    query = job.pairs()
    stages.run_to_end(query)
    # The reading, and the alert for two hours.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
    assert job.spark.read.parquet(job.ws.table("pairs")).count() == 1


def test_evicted_rows_leave_the_memory(spark, tmp_path):
    """A store in memory holds only the state that is left after old rows went."""
    start = F.timestamp_seconds(F.lit(1_700_000_000) + F.when(F.col("id") == 0, 4 * 86_400).otherwise(0))
    for kind, schema, number in (("readings", READING_SCHEMA, 20_000), ("alerts", ALERT_SCHEMA, 2)):
        third = F.col("id").cast("int") if kind == "readings" else F.lit("red")
        (spark.range(number).select(F.lit("7"), start, third, F.lit("Beja"), F.lit(0), "id").toDF(*schema.fieldNames())
         .write.parquet(f"{tmp_path}/{kind}"))
    readings, alerts = (spark.readStream.schema(schema).parquet(f"{tmp_path}/{kind}")
                        for kind, schema in (("readings", READING_SCHEMA), ("alerts", ALERT_SCHEMA)))
    store = {"spark.sql.streaming.stateStore.providerClass":
             "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}
    with stages._settings(spark, store), stages.state_partitions(spark, 1):
        query = stages.start_pairs(readings, alerts, f"{tmp_path}/pairs", f"{tmp_path}/checkpoint")
    stages.run_to_end(query)
    full, left = (progress["stateOperators"][0] for progress in query.recentProgress)
    assert (full["numRowsTotal"], left["numRowsTotal"]) == (20_004, 3)
    assert left["memoryUsedBytes"] < full["memoryUsedBytes"] / 10
