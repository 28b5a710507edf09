"""Payload validation rules, case by case, on made-up messages."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from stationpulse.operators import ingest
from stationpulse.plans.expected_sql import VALID_ALERTS_CTE, VALID_READINGS_CTE
from stationpulse.schemas import MESSAGE_SCHEMA

TS = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up reading payloads and the expected (outcome, temperature, location).
READING_CASES = [
    ('{"temperature":5,"location":"Beja"}', ("valid", 5, "Beja")),
    ('{ "location": "Évora", "temperature": -3 }', ("valid", -3, "Évora")),
    ('{"temperature":null,"location":"Beja"}', ("valid", 0, "Beja")),
    ('{"location":"Beja"}', ("valid", 0, "Beja")),
    ('{"temperature":"12","location":"Beja"}', ("valid", 12, "Beja")),
    ('{"temperature":"-7"}', ("valid", -7, None)),
    ('{"temperature":12.7,"location":"Beja"}', ("valid", 12, "Beja")),
    ('{"temperature":-1.4}', ("valid", -1, None)),
    ('{"temperature":1.27e1}', ("valid", 12, None)),
    ('{"temperature":5,"location":null}', ("valid", 5, None)),
    ('{"temperature":5,"location":7}', ("valid", 5, "7")),
    ('{"temperature":5,"location":true}', ("valid", 5, "true")),
    ('{"temperature":5,"location":" Beja "}', ("valid", 5, " Beja ")),
    ('{}', ("valid", 0, None)),
    ('{"temperature":"warm","location":"Beja"}', ("bad_temperature", None, None)),
    ('{"temperature":"12.7"}', ("bad_temperature", None, None)),
    ('{"temperature":true,"location":"Beja"}', ("bad_temperature", None, None)),
    ('{"temperature":3000000000,"location":"Beja"}', ("bad_temperature", None, None)),
    ('{"temperature":"3000000000"}', ("bad_temperature", None, None)),
    ('{"temperature":[1]}', ("bad_temperature", None, None)),
    ('{"temperature":{"c":1}}', ("bad_temperature", None, None)),
    ('{"temperature":5,"location":"Beja","firmware":"v2"}', ("unknown_field", None, None)),
    ('{"temperature":"warm","x":1}', ("unknown_field", None, None)),
    ('{"temperature":5,"location":{"a":1}}', ("bad_location", None, None)),
    ('{"temperature":5,"location":["Beja"]}', ("bad_location", None, None)),
    ('{"temperature":5,"locat', ("not_json", None, None)),
    ('[{"temperature":5,"location":"Beja"}]', ("not_json", None, None)),
    ('5', ("not_json", None, None)),
    ('', ("not_json", None, None)),
    (None, ("not_json", None, None)),
    ('{"temperature":5}xyz', ("not_json", None, None)),
    ('{"temperature":5}{"temperature":6}', ("not_json", None, None)),
    ('{"temperature":5} ]', ("not_json", None, None)),
    ('{"temperature":5},1', ("not_json", None, None)),
    ('{"temperature":"12\\n"}', ("bad_temperature", None, None)),
    ('{"location":12345678901234567890}', ("valid", 0, "12345678901234567890")),
]

# Made-up alert payloads and the expected (outcome, type, location).
ALERT_CASES = [
    ('{"type":"red","location":"Beja"}', ("valid", "red", "Beja")),
    ('{ "location": "Beja", "type": " red" }', ("valid", " red", "Beja")),
    ('{"type":"RED"}', ("valid", "RED", None)),
    ('{"type":null,"location":null}', ("valid", None, None)),
    ('{"location":"Beja"}', ("valid", None, "Beja")),
    ('{"type":1,"location":"Beja"}', ("valid", "1", "Beja")),
    ('{"type":true}', ("valid", "true", None)),
    ('{"type":"green","location":"Beja","sensor_note":"x"}', ("unknown_field", None, None)),
    ('{"type":["red"]}', ("bad_type", None, None)),
    ('{"type":{"a":"red"},"location":["x"]}', ("bad_type", None, None)),
    ('{"type":"red","location":{"a":1}}', ("bad_location", None, None)),
    ('{"type":"red","loca', ("not_json", None, None)),
    ('[]', ("not_json", None, None)),
    ('', ("not_json", None, None)),
    (None, ("not_json", None, None)),
]


def _messages(spark, payloads, topic):
    rows = [(b"1042", None if p is None else p.encode("utf-8"), topic, 0, i, TS, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _decoded(df, fields):
    return {r.offset: (r.outcome, *(r[f] if r.outcome == "valid" else None for f in fields))
            for r in df.collect()}


def test_reading_rules(spark):
    msgs = _messages(spark, [p for p, _ in READING_CASES], "station-readings")
    got = _decoded(ingest.decode_readings(msgs), ["temperature", "location"])
    for i, (payload, want) in enumerate(READING_CASES):
        assert got[i] == want, payload


def test_alert_rules(spark):
    msgs = _messages(spark, [p for p, _ in ALERT_CASES], "station-alerts")
    got = _decoded(ingest.decode_alerts(msgs), ["type", "location"])
    for i, (payload, want) in enumerate(ALERT_CASES):
        assert got[i] == want, payload


@pytest.mark.parametrize("kind", ["readings", "alerts"])
def test_duckdb_statement_applies_the_same_rules(spark, tmp_path, kind):
    cases = READING_CASES if kind == "readings" else ALERT_CASES
    table = "reading_messages" if kind == "readings" else "alert_messages"
    path = str(tmp_path / f"{table}.parquet")
    _messages(spark, [p for p, _ in cases], table).coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cte = VALID_READINGS_CTE if kind == "readings" else VALID_ALERTS_CTE
    decoded = "reading_decoded" if kind == "readings" else "alert_decoded"
    field = "temperature" if kind == "readings" else "type"
    rows = con.execute(f'WITH {cte} SELECT "offset", outcome, {field}, location FROM {decoded}').fetchall()
    for offset, outcome, value, location in rows:
        want = cases[offset][1]
        got = (outcome, value, location) if outcome == "valid" else (outcome, None, None)
        assert got == want, cases[offset][0]


def test_rejects_and_valid_rows_account_for_every_message(spark, sf001):
    from stationpulse.plans import batch, tables
    total = tables.reading_messages(spark, sf001).count()
    valid = batch.ingest_readings(spark, sf001).count()
    rejected = batch.reading_payload_rejects(spark, sf001)
    assert valid + rejected.count() == total
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"not_json", "unknown_field", "bad_temperature", "bad_location"}


def test_keys_kept_exactly(spark):
    # Made-up keys: padded, zero-led, empty and missing.
    rows = [(k, b'{"temperature":1}', "t", 0, i, TS, 0)
            for i, k in enumerate([b"7", b"7 ", b"07", b"", None])]
    out = ingest.valid_readings(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert sorted((r.station is None, r.station) for r in out.collect()) == \
        sorted([(False, "7"), (False, "7 "), (False, "07"), (False, ""), (True, None)])
    counts = {r.station: r.n for r in out.groupBy("station").agg(F.count("*").alias("n")).collect()}
    assert counts == {"7": 1, "7 ": 1, "07": 1, "": 1, None: 1}
