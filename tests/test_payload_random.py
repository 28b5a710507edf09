"""Randomly generated payloads: the Spark decode and the DuckDB statement,
written independently, agree on every message."""

from __future__ import annotations

import datetime as dt
import json
import random

import duckdb
import pytest

from stationpulse.operators import ingest
from stationpulse.plans.expected_sql import VALID_ALERTS_CTE, VALID_READINGS_CTE
from stationpulse.schemas import MESSAGE_SCHEMA

TS = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _value(rnd: random.Random):
    choice = rnd.randrange(12)
    if choice == 0:
        return rnd.randint(-50, 50)
    if choice == 1:
        return rnd.choice([2147483647, -2147483648, 2147483648, 3000000000, -9999])
    if choice == 2:
        return round(rnd.uniform(-40, 40), rnd.randint(1, 3))
    if choice == 3:
        return str(rnd.randint(-99, 99))
    if choice == 4:
        return rnd.choice(["warm", "12.5", " 7", "+3", "", "007", "-0"])
    if choice == 5:
        return rnd.choice([True, False])
    if choice == 6:
        return None
    if choice == 7:
        return {"c": rnd.randint(0, 3)}
    if choice == 8:
        return [rnd.randint(0, 3)]
    if choice == 9:
        return rnd.choice(["Beja", " Évora", "ÉVORA", "Vale de Çeurñu", "red", "RED"])
    if choice == 10:
        return rnd.choice([1e3, -2.5e1, 1.5e-1])
    return rnd.randint(-5, 5)


def _payload(rnd: random.Random, names: tuple[str, str]) -> str | None:
    shape = rnd.randrange(10)
    if shape == 0:
        return None
    obj = {}
    for name in names:
        if rnd.random() < 0.8:
            obj[name] = _value(rnd)
    if rnd.random() < 0.1:
        obj["firmware"] = "v1"
    text = json.dumps(obj, ensure_ascii=rnd.random() < 0.5,
                      separators=rnd.choice([(",", ":"), (", ", ": ")]))
    if shape == 1:
        return text[: rnd.randrange(len(text))]
    if shape == 2:
        return "[" + text + "]"
    return text


@pytest.mark.parametrize("kind", ["readings", "alerts"])
def test_random_payloads_agree(spark, tmp_path, kind):
    rnd = random.Random(7 if kind == "readings" else 11)
    names = ("temperature", "location") if kind == "readings" else ("type", "location")
    payloads = [_payload(rnd, names) for _ in range(3000)]
    table = "reading_messages" if kind == "readings" else "alert_messages"
    rows = [(b"5", None if p is None else p.encode("utf-8"), table, 0, i, TS, 0)
            for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    decode = ingest.decode_readings if kind == "readings" else ingest.decode_alerts
    field = names[0]
    got = {r.offset: (r.outcome, r[field], r.location) if r.outcome == "valid"
           else (r.outcome, None, None)
           for r in decode(messages).collect()}
    path = str(tmp_path / table)
    messages.coalesce(1).write.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cte = VALID_READINGS_CTE if kind == "readings" else VALID_ALERTS_CTE
    decoded = "reading_decoded" if kind == "readings" else "alert_decoded"
    want = {o: (outcome, v, loc) if outcome == "valid" else (outcome, None, None)
            for o, outcome, v, loc in con.execute(
                f'WITH {cte} SELECT "offset", outcome, {field}, location FROM {decoded}').fetchall()}
    mismatches = [(payloads[o], got[o], want[o]) for o in sorted(got) if got[o] != want[o]]
    assert not mismatches, mismatches[:10]
