"""Spellings of a place, neighbours of a station, confirmed alerts and last readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from stationpulse.operators import places, running
from stationpulse.schemas import ALERT_SCHEMA, READING_SCHEMA
from tests.compare import spark_rows

START = datetime(2024, 3, 1, 10)


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_spellings_are_one_place(spark):
    readings = spark.createDataFrame([
        ("1", at(0), 5, "Malmö", 0, 0), (None, at(0), -3, "malmö ", 0, 1), ("1", at(0), 9, "MALMÖ", 0, 2),
        ("1", at(0), 1, "Malmo", 0, 3), ("1", at(0), 1, None, 0, 4), ("2", at(0), 7, "Straße", 0, 5)], READING_SCHEMA)
    alerts = spark.createDataFrame([
        ("1", at(0), "red", "MALMÖ", 0, 0), ("1", at(0), None, "STRASSE", 0, 1), ("1", at(0), "red", "  ", 0, 2)], ALERT_SCHEMA)
    got = {r.place: tuple(r)[1:] for r in places.place_report(readings, alerts).collect()}
    assert got == {
        "MALMÖ": (["MALMÖ", "Malmö", "malmö "], 3, -3, 9, 1),
        "Malmo": (["Malmo"], 1, 1, 1, 0),
        "STRASSE": (["STRASSE", "Straße"], 1, 7, 7, 1),
        "  ": (["  "], 0, None, None, 1)}
    assert places.place_report(readings.limit(0), alerts.limit(0)).count() == 0


def test_bias_of_stations_and_a_common_offset(spark):
    rows = [("1", at(0), 10, "A", 0, 0), ("1", at(5), 13, "A", 0, 1), ("2", at(9), 8, "A", 0, 2), ("3", at(9), 9, "A", 0, 3),
            ("1", at(60), 4, "A", 0, 4), ("2", at(70), 8, "A", 0, 5), ("3", at(200), 4, "A", 0, 6), ("4", at(0), 4, "B", 0, 7)]
    want = {"1": (2, -0.5), "2": (2, 0.666667), "3": (1, -1.333333)}
    for offset in 0, 1_000_003:
        readings = spark.createDataFrame([(*r[:2], r[2] + offset, *r[3:]) for r in rows], READING_SCHEMA)
        assert {r.station: tuple(r)[1:] for r in places.station_bias(readings).collect()} == want


def test_other_stations_within_an_hour_confirm_an_alert(spark):
    rows = [("1", 0), ("2", 60), ("2", 60), ("3", 121), ("2", 180), (None, 61), ("1", 300)]
    alerts = spark.createDataFrame(
        [(s, at(m), "red", "A", 0, n) for n, (s, m) in enumerate(rows)]
        + [("9", at(0), "red", "B", 0, 7), ("9", at(0), "red", None, 0, 8), ("9", at(0), "green", "A", 0, 9)], ALERT_SCHEMA)
    got = {r.offset: r.n_other_stations for r in running.red_alert_confirmation(alerts).collect()}
    assert got == {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 0, 7: 0, 8: 0}


def test_last_reading_however_old(spark):
    readings = spark.createDataFrame([
        ("1", at(0), 1, "A", 0, 5), ("1", at(0), 2, None, 1, 3), ("1", at(500), 3, "C", 0, 6), (None, at(0), 4, "D", 0, 7)], READING_SCHEMA)
    alerts = spark.createDataFrame([
        ("1", at(-1), "red", "X", 0, 0), ("1", at(0), None, "X", 0, 1), ("1", at(499), "red", "X", 0, 2),
        ("1", at(500), "red", "X", 0, 3), (None, at(9), "red", "X", 0, 4), ("01", at(9), "red", "X", 0, 5)], ALERT_SCHEMA)
    rows = running.with_last_reading(alerts, readings)
    assert rows.columns == [*alerts.columns, "reading_ts", "temperature", "reading_location"]
    assert {r.offset: (r.temperature, r.reading_location) for r in rows.collect()} == {
        0: (None, None), 1: (2, None), 2: (2, None), 3: (3, "C"), 4: (None, None), 5: (None, None)}
    assert len(spark_rows(running.with_last_reading(alerts, readings.limit(0)))) == 6
