"""All continuous jobs together on one workspace: their two output topics, a
failure in the middle, and a feed with many batches."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stationpulse.plans import batch, feeds, streams
from stationpulse.sources.messages import read_messages, table_path
from stationpulse.streaming import feed as feed_module
from stationpulse.streaming import replay
from stationpulse.streaming.feed import Feed
from stationpulse.streaming.workspace import new_workspace
from tests.compare import canonical, spark_rows


def _expected(spark, tables_dir):
    shared = feeds.results_feed(spark, tables_dir).select(F.lit("results").alias("topic"), "query", "key", "window_start", "value")
    counts = batch.readings_per_station(spark, tables_dir).select(
        F.lit("temperature-readings"), F.lit("readings_per_station"), "station", F.lit(None).cast("timestamp"), F.col("n_readings").cast("string"))
    return canonical(spark_rows(shared.union(counts)))


def test_jobs_go_on_after_a_failure_without_loss_or_double_counts(spark, sf0001, tmp_path, monkeypatch):
    ws = new_workspace(spark, "test_live_jobs")
    job = streams.ContinuousJob(
        spark, ws, {kind: ws.inbox(kind) for kind in streams.TOPIC_TABLES}, state_partitions=2,
        feeds={"results": f"{tmp_path}/results", "reading_counts": f"{tmp_path}/counts"})
    pieces = {kind: replay.arrival_slices(read_messages(spark, table_path(sf0001, name)), 2) for kind, name in streams.TOPIC_TABLES.items()}
    publish = Feed.publish

    def fail_after_publishing(self, query, *batch):
        publish(self, query, *batch)
        if query == "readings_per_station":
            raise RuntimeError("stopped between publishing a batch and committing it")

    for n in range(2):
        for kind in pieces:
            replay.release(pieces[kind][n], ws.inbox(kind))
        if n == 0:
            monkeypatch.setattr(Feed, "publish", fail_after_publishing)
            with pytest.raises(StreamingQueryException):
                streams.catch_up(job)
            monkeypatch.setattr(Feed, "publish", publish)
        else:
            streams.catch_up(job)
    exact = F.col("query").isin([q for q, (source, _, _) in streams.PUBLISHED.items() if source != "pairs"])
    got = streams.current_results(job)
    names = {q for q, (source, _, _) in streams.PUBLISHED.items() if source != "pairs"}
    want = [row for row in _expected(spark, sf0001) if row[1][1] in names]
    assert canonical(spark_rows(got.filter(exact))) == want
    # Each result is in the folder that was named for it.
    assert (tmp_path / "results/query=alerts_per_type").is_dir() and (tmp_path / "counts/query=readings_per_station").is_dir()


def test_all_jobs_in_one_run_equal_the_batch_results(spark, sf0001):
    assert canonical(spark_rows(streams.live_topic_jobs(spark, sf0001))) == _expected(spark, sf0001)


def test_latest_messages_are_read_from_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed_module, "BATCHES", 3)
    feed = Feed(spark, str(tmp_path / "feed"))
    assert feed.latest("counts").collect() == []

    def publish(run, n):
        feed.publish("counts", run, spark.createDataFrame([("all", str(n)), (f"k{n % 5}", str(n)), (None, str(n))], "key string, value string"), n)

    for n in range(11):
        publish("a", n)
        publish("a", n)  # A batch that comes again changes nothing.
        assert len(feed.ledger.read("counts")["batches"]) < 3
    assert {(r.key, r.value) for r in feed.latest("counts").collect()} == {
        ("all", "10"), (None, "10"), ("k0", "10"), ("k1", "6"), ("k2", "7"), ("k3", "8"), ("k4", "9")}
    publish("b", 0)  # A fresh checkpoint starts the result anew.
    assert {(r.key, r.value) for r in feed.latest("counts").collect()} == {("all", "0"), (None, "0"), ("k0", "0")}
