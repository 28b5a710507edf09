"""The daily history of readings over several updates."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from stationpulse.operators import incidents, ingest
from stationpulse.plans.history import ReadingHistory
from stationpulse.plans.incidents import reading_history
from stationpulse.schemas import MESSAGE_SCHEMA
from stationpulse.sources.messages import read_messages, table_path
from stationpulse.streaming import replay
from tests.compare import canonical, spark_rows


def _files(path):
    return {f: f.stat().st_mtime_ns for f in path.rglob("*") if f.is_file()}


def test_updates_in_parts_equal_one_pass(spark, sf0001, tmp_path):
    messages = read_messages(spark, table_path(sf0001, "reading_messages"))
    history = ReadingHistory(spark, str(tmp_path / "history"))
    assert history.read().collect() == []
    for piece in replay.arrival_slices(messages, 3):
        assert history.update(piece)
    expected = canonical(spark_rows(incidents.distinct_readings(ingest.valid_readings(messages))))
    assert canonical(spark_rows(history.read())) == expected

    before = _files(tmp_path)
    assert not history.update(messages)
    assert canonical(spark_rows(reading_history(spark, sf0001, str(tmp_path / "history")))) == expected
    assert _files(tmp_path) == before


def test_an_update_touches_only_its_days_and_can_fail_midway(spark, tmp_path, monkeypatch):
    def message(offset, ts, temperature):
        return (b"7", b'{"temperature": %d, "location": "Ytre"}' % temperature, "station-readings", 0, offset, ts, 0)

    def messages(*rows):
        return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, ts string, timestampType int").select(
            *(F.to_timestamp("ts").alias(f) if f == "timestamp" else F.col(f) for f in MESSAGE_SCHEMA.fieldNames()))

    history = ReadingHistory(spark, str(tmp_path))
    history.update(messages(message(0, "2024-03-01 10:00:00", 5), message(1, "2024-03-02 10:00:00", 6)))
    folders = history.ledger.read("history")["days"]
    more = messages(message(2, "2024-03-02 10:00:00", 6), message(3, "2024-03-02 11:00:00", 1))

    def fail(*_):
        raise RuntimeError("stopped before the update was noted")

    with monkeypatch.context() as broken:
        broken.setattr(history.ledger, "write", fail)
        with pytest.raises(RuntimeError):
            history.update(more)
    assert sorted(r.n_messages for r in history.read().collect()) == [1, 1]

    history.update(more)
    assert history.ledger.read("history")["days"]["2024-03-01"] == folders["2024-03-01"]
    assert sorted((r.temperature, r.n_messages) for r in history.read(first=date(2024, 3, 2)).collect()) == [(1, 1), (6, 2)]
    assert [r.temperature for r in history.read(last=date(2024, 3, 1)).collect()] == [5]
