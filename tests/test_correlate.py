"""The reading/alert interval join and the queries over its pairs, on a
hand-built edge-case table and against a brute-force join."""

from __future__ import annotations

import datetime as dt
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationpulse.operators import aggregates as A
from stationpulse.operators import correlate as C
from stationpulse.schemas import ALERT_SCHEMA, READING_SCHEMA


def t(hh, mm, ss=0, ms=0):
    return dt.datetime(2024, 1, 1, hh, mm, ss, ms * 1000, tzinfo=dt.timezone.utc)


# Edge cases: join bounds, pair time, multiplicity, seeds.
READINGS = [
    ("0", t(10, 0), 10, "Beja"),           # one alert
    ("0", t(10, 50), 20, "Beja"),          # two alerts, two hours
    ("0", t(12, 10), 33, "Beja"),          # exactly 1 h after an alert
    ("0", t(12, 10, 0, 1), -40, "Beja"),   # 1 ms later: out
    ("1", t(10, 15), -9, "Beja"),          # all negative, no red alert
    ("1", t(10, 20), -3, "Beja"),
    ("4", t(9, 0), -7, "Évora"),           # exactly 1 h before an alert
    ("4", t(9, 0), -7, "Évora"),           # a duplicate counts twice
    ("8", t(10, 0), 1200, "Santarém"),     # no alert, above the 999 seed
]
ALERTS = [
    ("0", t(10, 30), "red", "Beja"),
    ("0", t(11, 10), "red", "Beja"),
    ("1", t(10, 0), "green", "Beja"),
    ("1", t(10, 5), "RED", "Beja"),
    ("4", t(10, 0), "red", "Faro"),
    ("12", t(10, 0), "red", "Castelo Branco"),
]


@pytest.fixture(scope="module")
def edge(spark):
    r = spark.createDataFrame([(*row, 0, i) for i, row in enumerate(READINGS)], READING_SCHEMA)
    a = spark.createDataFrame([(*row, 0, i) for i, row in enumerate(ALERTS)], ALERT_SCHEMA)
    return r, a


def rows(df):
    out = []
    for row in df.collect():
        vals = []
        for v in row:
            if isinstance(v, dt.datetime):
                v = v.astimezone(dt.timezone.utc).strftime("%H:%M")
            elif isinstance(v, float):
                v = round(v, 6)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def test_pair_counts(edge):
    r, a = edge
    assert C.reading_alert_pairs(r, a).count() == 10
    assert C.reading_red_alert_pairs(r, a).count() == 6


def test_single_stream_results(edge):
    r, a = edge
    assert rows(A.readings_per_station(r)) == rows_of([("0", 4), ("1", 2), ("4", 2), ("8", 1)])
    assert rows(A.readings_per_location(r)) == rows_of([("Beja", 6), ("Évora", 2), ("Santarém", 1)])
    assert rows(A.temperature_range_per_station(r)) == rows_of(
        [("0", -40, 33), ("1", -9, -3), ("4", -7, -7), ("8", 1200, 1200)])
    assert rows(A.temperature_range_per_station(r, seeded=True)) == rows_of(
        [("0", -40, 33), ("1", -9, 0), ("4", -7, 0), ("8", 999, 1200)])
    assert rows(A.temperature_range_per_location(r)) == rows_of(
        [("Beja", -40, 33), ("Évora", -7, -7), ("Santarém", 1200, 1200)])
    assert rows(A.temperature_range_per_location(r, seeded=True)) == rows_of(
        [("Beja", -40, 33), ("Évora", -7, 0), ("Santarém", 1200, 1200)])
    assert rows(A.alerts_per_station(a)) == rows_of([("0", 2), ("1", 2), ("4", 1), ("12", 1)])
    assert rows(A.alerts_per_type(a)) == rows_of([("red", 4), ("green", 1), ("RED", 1)])
    assert rows(A.avg_temperature_per_station(r)) == rows_of(
        [("0", 5.75), ("1", -6.0), ("4", -7.0), ("8", 1200.0)])


def rows_of(values):
    return sorted(values, key=repr)


def test_pair_results(edge):
    r, a = edge
    red = C.reading_red_alert_pairs(r, a)
    pairs = C.reading_alert_pairs(r, a)
    assert rows(A.min_temperature_per_type(red)) == [("red", -7)]
    assert rows(A.hourly_max_temperature_per_location(pairs)) == rows_of(
        [("Beja", "10:00", 20), ("Beja", "11:00", 20), ("Beja", "12:00", 33), ("Évora", "10:00", -7)])
    assert rows(A.min_temperature_per_station(red)) == rows_of([("0", 10), ("4", -7)])
    # A row for 09:00 would mean the reading time picked the hour.
    assert rows(A.hourly_avg_temperature_per_type(red)) == rows_of(
        [("red", "10:00", 4.0), ("red", "11:00", 20.0), ("red", "12:00", 33.0)])


def test_no_red_pairs_gives_no_row(edge, spark):
    r, a = edge
    green_only = a.where(F.col("type") != "red")
    assert A.min_temperature_per_type(C.reading_red_alert_pairs(r, green_only)).count() == 0


def brute_force(readings, alerts, tolerance):
    out = []
    for rs, rts, temp, loc in readings:
        for ast, ats, typ, _ in alerts:
            if rs is not None and rs == ast and abs(rts - ats) <= tolerance:
                out.append((rs, max(rts, ats), typ, temp, loc))
    return out


@pytest.mark.parametrize("seed,tolerance_min", [(1, 60), (2, 60), (3, 7), (4, 180)])
def test_bucketed_join_equals_brute_force(spark, seed, tolerance_min):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    stations = ["7", "7", "7", "1", "2", "01", "7 ", None]   # one hot station, odd keys

    def ts():
        # Whole minutes around bucket edges make boundary ties common.
        return base + timedelta(minutes=rnd.randint(0, 600))
    readings = [(rnd.choice(stations), ts(), rnd.randint(-20, 40), rnd.choice(["A", "B", None]))
                for _ in range(300)]
    alerts = [(rnd.choice(stations), ts(), rnd.choice(["red", "green", None, "RED"]), "X")
              for _ in range(120)]
    tolerance = timedelta(minutes=tolerance_min)
    r = spark.createDataFrame([(*x, 0, i) for i, x in enumerate(readings)], READING_SCHEMA)
    a = spark.createDataFrame([(*x, 0, i) for i, x in enumerate(alerts)], ALERT_SCHEMA)
    got = sorted((s, ts_.astimezone(dt.timezone.utc), ty or "", te, lo or "")
                 for s, ts_, ty, te, lo in C.match(r, a, tolerance).collect())
    want = sorted((s, ts_, ty or "", te, lo or "") for s, ts_, ty, te, lo
                  in brute_force(readings, alerts, tolerance))
    assert got == want


@pytest.mark.parametrize("salts", [2, 5])
def test_salted_join_finds_the_same_pairs(edge, spark, salts):
    chance = random.Random(salts)
    busy = [("7", t(10, 0) + timedelta(seconds=chance.randrange(20_000)), n, None, n % 3, n) for n in range(400)]
    raised = [("7", t(10, 0) + timedelta(seconds=chance.randrange(20_000)), "red", None, 0, n) for n in range(30)]
    r = edge[0].unionAll(spark.createDataFrame(busy, READING_SCHEMA))
    a = edge[1].unionAll(spark.createDataFrame(raised, ALERT_SCHEMA))
    pairs = C.match(r, a, salts=salts)
    near = sum(abs(x[1] - y[1]) <= timedelta(hours=1) for x in busy for y in raised)
    assert rows(pairs) == rows(C.match(r, a)) and pairs.count() == 10 + near
