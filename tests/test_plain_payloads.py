"""Payloads of the usual form are read without a JSON parse, with its results."""

from __future__ import annotations

import datetime as dt

import pytest

from stationpulse.functions import payload
from stationpulse.operators import ingest
from stationpulse.schemas import MESSAGE_SCHEMA

# Made up for this test: texts with the fields that they hold.
PLAIN = {
    "temperature": {
        b'{"temperature": 12, "location": "Beja"}': (12, "Beja"),
        b'{"temperature":-0,"location":""}': (0, ""),
        ' {\t"temperature" : -273 , "location" : " Évora, {x}: 漢 "}\n'.encode(): (-273, " Évora, {x}: 漢 "),
    },
    "type": {b'{"type":"red","location":"Beja"}': ("red", "Beja"), b'{"type": "", "location": " red"}': ("", " red")},
}
OTHERS = {
    "temperature": [
        None, b"", b'{"temperature": 012, "location": "x"}', b'{"temperature": 1234567890, "location": "x"}',
        b'{"temperature": 1, "location": "a\\"b"}', b'{"temperature": 1, "location": "a\nb"}',
        b'{"temperature": 1, "location": "\xff"}', b'{"temperature": 1, "location": "x"} {}', b'{"location": "x"}',
        b'{"temperature": 1, "location": "x", "location": "y"}', b'{"temperature": 1.5, "location": "x"}'],
    "type": [b'{"type": 5, "location": "x"}', b'{"type": "red", "location": null}'],
}


@pytest.mark.parametrize("first", ["temperature", "type"])
def test_only_plain_payloads_skip_the_parse(spark, monkeypatch, first):
    values = [*PLAIN[first], *OTHERS[first]]
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    messages = spark.createDataFrame(
        [tuple({"key": b"7", "value": v, "topic": "t", "partition": 0, "offset": i, "timestamp": at, "timestampType": 0}[name]
               for name in MESSAGE_SCHEMA.fieldNames()) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    decode = ingest.decode_readings if first == "temperature" else ingest.decode_alerts

    found = messages.select("offset", payload.is_plain(messages["value"], first)).collect()
    assert dict(map(tuple, found)) == {i: v in PLAIN[first] for i, v in enumerate(values)}
    rows = decode(messages).orderBy("offset").collect()
    assert [(r["outcome"], r[first], r["location"]) for r in rows[:len(PLAIN[first])]] == [
        (payload.VALID, *fields) for fields in PLAIN[first].values()]

    monkeypatch.setitem(payload.PLAIN, first, r"^never\z")
    assert decode(messages).orderBy("offset").collect() == rows


@pytest.mark.parametrize("decode, first", [(ingest.valid_readings, "temperature"), (ingest.valid_alerts, "type")])
def test_payloads_are_matched_once(spark, decode, first):
    plan = decode(spark.createDataFrame([(b"7", b"{}", "t", 0, 0, None, 0)], MESSAGE_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(payload.PLAIN[first]) == 1
