"""Messages set aside by the continuous ingest."""

from __future__ import annotations

import os

from stationpulse.plans import batch, streams
from stationpulse.schemas import MESSAGE_SCHEMA
from tests.compare import canonical, spark_rows
from tests.conftest import data_root


def test_stream_sets_aside_what_the_batch_job_does(spark):
    odd = os.path.join(data_root(), "odd")
    got = streams.reading_rejects_stream(spark, odd)
    want = batch.reading_payload_rejects(spark, odd)
    assert got.columns == want.columns
    assert want.count() and canonical(spark_rows(got)) == canonical(spark_rows(want))


def test_empty_topic_sets_nothing_aside(spark, tmp_path):
    spark.createDataFrame([], MESSAGE_SCHEMA).write.parquet(str(tmp_path / "reading_messages.parquet"))
    assert streams.reading_rejects_stream(spark, str(tmp_path)).collect() == []
