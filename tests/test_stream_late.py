"""Late data and restarts in the continuous jobs: step-by-step arrivals,
each step a restart of the job on its checkpoints."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from stationpulse.plans import streams
from stationpulse.schemas import MESSAGE_SCHEMA
from stationpulse.streaming import stages as S
from stationpulse.streaming.workspace import Workspace


def at(day, hh, mm, ms=0):
    return dt.datetime(2024, 1, day, hh, mm, 0, ms * 1000, tzinfo=dt.timezone.utc)


class Topics:
    """Made-up readings and alerts dropped into a job's inboxes."""

    def __init__(self, spark, ws):
        self.spark, self.ws, self.offset = spark, ws, 0

    def _drop(self, topic, rows):
        msgs = []
        for station, ts, payload in rows:
            self.offset += 1
            msgs.append((station.encode(), json.dumps(payload).encode(), topic, 0,
                         self.offset, ts, 0))
        (self.spark.createDataFrame(msgs, MESSAGE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.ws.inbox(topic)))

    def readings(self, *rows):
        self._drop("readings", [(s, ts, {"temperature": t, "location": loc})
                                for s, ts, t, loc in rows])

    def alerts(self, *rows):
        self._drop("alerts", [(s, ts, {"type": ty, "location": loc}) for s, ts, ty, loc in rows])


def _job(spark, tmp_path):
    ws = Workspace(str(tmp_path / uuid.uuid4().hex))
    job = streams.ContinuousJob(spark, ws, {"readings": ws.inbox("readings"),
                                            "alerts": ws.inbox("alerts")})
    return job, Topics(spark, ws)


def test_hour_stays_open_for_grace_then_drops(spark, tmp_path):
    job, topics = _job(spark, tmp_path)
    steps = [at(1, 10, 10), at(2, 10, 30), at(1, 10, 5), at(2, 11, 0), at(1, 10, 55)]
    dropped = []
    for ts in steps:
        topics.readings(("7", ts, 1, "Beja"))
        S.run_to_end(job.ingest("readings"))
        S.run_to_end(streams.hourly_count_with_grace(job))
        dropped.append(streams.dropped_readings(job))
    latest = {r.window_start.astimezone(dt.timezone.utc): int(r.value) for r in
              job.latest("hourly_readings", feed="late_data", hourly=True).collect()}
    assert latest == {at(1, 10, 0): 2, at(2, 10, 0): 1, at(2, 11, 0): 1}
    assert dropped == [0, 0, 0, 0, 1]


def test_ten_late_readings_of_one_hour_are_ten(spark, tmp_path):
    job, topics = _job(spark, tmp_path)
    for rows in ([("7", at(3, 10, 0), 1, "Beja")], [("7", at(3, 10, 1), 1, "Beja")],
                 [(str(n), at(1, 10, n), 1, "Beja") for n in range(10)]):
        topics.readings(*rows)
        S.run_to_end(job.ingest("readings"))
        S.run_to_end(streams.hourly_count_with_grace(job))
    assert streams.dropped_readings(job) == 10


def test_job_takes_a_stream_as_source(spark, tmp_path):
    _, topics = _job(spark, tmp_path)
    topics.readings(("7", at(1, 10, 0), 1, "Beja"), ("7", at(1, 11, 0), 2, "Beja"))
    live = spark.readStream.schema(MESSAGE_SCHEMA).parquet(topics.ws.inbox("readings"))
    job = streams.ContinuousJob(spark, Workspace(str(tmp_path / "live")), {"readings": live})
    assert [tuple(r) for r in streams.resume_count(spark, job).collect()] == [("7", 2)]


def test_join_holds_state_for_late_partners_then_evicts(spark, tmp_path):
    job, topics = _job(spark, tmp_path)

    def run():
        S.run_to_end(job.ingest("readings"))
        S.run_to_end(job.ingest("alerts"))
        S.run_to_end(job.pairs())
        return spark.read.schema(S.PAIR_SCHEMA).parquet(job.ws.table("pairs")).count()

    topics.readings(("0", at(1, 10, 0), 10, "Beja"), ("0", at(1, 10, 50), 20, "Beja"),
                    ("0", at(1, 12, 10), 33, "Beja"), ("0", at(1, 12, 10, 1), -40, "Beja"),
                    ("1", at(1, 10, 15), -9, "Beja"), ("1", at(1, 10, 20), -3, "Beja"),
                    ("4", at(1, 9, 0), -7, "Évora"), ("4", at(1, 9, 0), -7, "Évora"),
                    ("8", at(1, 10, 0), 1200, "Santarém"))
    topics.alerts(("0", at(1, 10, 30), "red", "Beja"), ("0", at(1, 11, 10), "red", "Beja"),
                  ("1", at(1, 10, 0), "green", "Beja"), ("1", at(1, 10, 5), "RED", "Beja"),
                  ("4", at(1, 10, 0), "red", "Faro"), ("12", at(1, 10, 0), "red", "Castelo Branco"))
    assert run() == 10
    topics.readings(("0", at(1, 10, 40), 4, "Beja"))      # late, within grace: two partners
    assert run() == 12
    topics.readings(("99", at(5, 10, 0), 1, "X"))
    topics.alerts(("98", at(5, 10, 0), "red", "X"))       # moves the watermark past Jan 1
    assert run() == 12
    topics.readings(("0", at(1, 10, 41), 4, "Beja"))      # too late: dropped, no pairs
    assert run() == 12


def test_rejects_set_aside_by_the_continuous_ingest(spark, tmp_path):
    job, topics = _job(spark, tmp_path)
    topics._drop("readings", [("1", at(1, 1, 0), {"temperature": "warm"}),
                              ("1", at(1, 1, 0), {"temperature": 3, "x": 1}),
                              ("1", at(1, 1, 0), {"temperature": 3})])
    S.run_to_end(job.ingest("readings"))
    table = spark.read.schema(S.INGESTED_READING_SCHEMA).parquet(job.ws.table("readings"))
    outcomes = sorted(r.outcome for r in table.select("outcome").collect())
    assert outcomes == ["bad_temperature", "unknown_field", "valid"]
    rejected = table.where("outcome <> 'valid'").select("key", "value").collect()
    assert all(r.key == "1" and r.value.startswith("{") for r in rejected)


def test_archive_and_audit_follow_the_streams(spark, tmp_path):
    from stationpulse.operators import aggregates as A
    from stationpulse.operators import publish as P
    job, topics = _job(spark, tmp_path)
    topics.readings(("7", at(1, 1, 0), 3, "Beja"), ("7", at(1, 1, 5), -2, None),
                    ("8", at(1, 1, 9), 5, "Faro"))
    S.run_to_end(job.ingest("readings"))
    S.run_to_end(job.publish("readings_per_location",
                             P.count_messages(A.readings_per_location(job.valid("readings")),
                                              "location", "n_readings")))
    archive = str(tmp_path / "archive")
    S.run_to_end(S.start_archive(spark, job.ws.feed(), archive, job.ws.checkpoint("archive")))
    lines = sorted(r.value for r in spark.read.text(archive).collect())
    assert lines == ["Beja => 1", "Faro => 1"]
    audit = str(tmp_path / "audit")
    S.run_to_end(S.start_text_log(P.reading_audit_lines(job.valid("readings")), audit,
                                  job.ws.checkpoint("audit")))
    got = sorted(r.value for r in spark.read.text(audit).collect())
    assert got == ["Key: 7 Temperature: -2 Location: null", "Key: 7 Temperature: 3 Location: Beja",
                   "Key: 8 Temperature: 5 Location: Faro"]


def test_ingest_and_pairs_report_taps(spark, tmp_path):
    job, topics = _job(spark, tmp_path)
    topics.readings(("0", at(1, 10, 0), 10, "Beja"), ("0", at(1, 10, 5), 11, "Beja"))
    topics._drop("readings", [("0", at(1, 10, 6), {"temperature": True})])
    topics.alerts(("0", at(1, 10, 30), "red", "Beja"))
    query = job.ingest("readings")
    S.run_to_end(query)
    metrics = [p["observedMetrics"]["ingest_readings"] for p in query.recentProgress
               if p.get("observedMetrics")]
    assert sum(m["messages"] for m in metrics) == 3
    assert sum(m["valid"] for m in metrics) == 2 and sum(m["rejected"] for m in metrics) == 1
    S.run_to_end(job.ingest("alerts"))
    pairs = job.pairs()
    S.run_to_end(pairs)
    seen = [p["observedMetrics"]["pairs"]["rows"] for p in pairs.recentProgress
            if p.get("observedMetrics")]
    assert sum(seen) == 2


def test_batch_tap_counts_without_changing_rows(spark, sf0001):
    from pyspark.sql import Observation
    from stationpulse.operators import ingest
    from stationpulse.operators.tap import tap_outcomes
    from stationpulse.plans import tables
    seen = Observation("decode")
    decoded = tap_outcomes(ingest.decode_readings(tables.reading_messages(spark, sf0001)), seen)
    n = decoded.count()
    got = seen.get
    assert got["messages"] == n and got["valid"] + got["rejected"] == n
