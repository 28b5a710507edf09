"""Order-free comparison of Spark results with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        return ("f", round(value, 9))
    if isinstance(value, (bytes, bytearray)):
        return ("b", bytes(value))
    if value is None:
        return ("n", "")
    if isinstance(value, bool):
        return ("o", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, list):
        return ("l", tuple(map(_norm, value)))
    return ("s", str(value))


def canonical(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    """Collect a Spark result with timestamps as UTC instants."""
    return [tuple(map(_utc, row)) for row in df.collect()]


def _utc(value):
    """Spark hands back local wall-clock time of the Python process."""
    if isinstance(value, list):
        return [_utc(v) for v in value]
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return value.astimezone(dt.timezone.utc)
    return value


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("reading_messages", "alert_messages", "countries"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_same(spark_df, tables_dir: str, sql: str):
    got = canonical(spark_rows(spark_df))
    want = canonical(duckdb_rows(tables_dir, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
