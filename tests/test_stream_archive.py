"""The archive that follows the shared results feed."""

from __future__ import annotations

from collections import Counter

from stationpulse.plans import feeds, streams
from stationpulse.schemas import MESSAGE_SCHEMA


def test_every_result_is_archived(spark, sf0001):
    got = Counter(r.line for r in streams.stream_results_archive(spark, sf0001).collect())
    want = Counter(r.line for r in feeds.result_archive(spark, sf0001).collect())
    assert want and not want - got


def test_archive_of_empty_topics_is_empty(spark, tmp_path):
    for name in ("reading_messages", "alert_messages"):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert streams.stream_results_archive(spark, str(tmp_path)).collect() == []
