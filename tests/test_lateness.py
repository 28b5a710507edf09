"""The blocked prefix scan for late arrivals equals a row-by-row scan."""

from __future__ import annotations

import datetime as dt
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from stationpulse.operators import lateness
from stationpulse.schemas import MESSAGE_SCHEMA


def brute(rows, grace):
    late = {}
    for topic, part, off, ts in rows:
        prev = [t for (tp, p, o, t) in rows if tp == topic and p == part and o < off]
        is_late = bool(prev) and (max(prev) - ts) > grace
        late.setdefault(topic, [0, 0])
        late[topic][0] += 1
        late[topic][1] += int(is_late)
    return sorted((k, v[0], v[1]) for k, v in late.items())


@pytest.mark.parametrize("block,fanout", [(4, 2), (3, 5), (1 << 14, 1 << 12)])
def test_prefix_scan_equals_brute_force(spark, block, fanout):
    rnd = random.Random(block * 31 + fanout)
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for topic in ("a", "b"):
        for part in range(3):
            for off in range(rnd.randint(0, 60)):
                ts = base + timedelta(hours=off) - timedelta(hours=rnd.choice([0, 0, 0, 5, 30, 50]))
                rows.append((topic, part, off, ts))
                if rnd.random() < 0.1:
                    rows.append((topic, part, off, ts))      # an exact copy
    msgs = spark.createDataFrame([(b"k", b"{}", tp, p, o, ts, 0) for tp, p, o, ts in rows],
                                 MESSAGE_SCHEMA)
    scanned = lateness.previous_max_timestamp(msgs, block, fanout)
    grace = timedelta(hours=24)
    late = (scanned.selectExpr("topic", "CAST(prev_max_ts IS NOT NULL AND "
                               "unix_micros(prev_max_ts) - unix_micros(ts) > 86400000000 AS INT)"
                               " AS late")
            .groupBy("topic").agg(F.count(F.lit(1)).alias("n"), F.sum("late").alias("k"))
            .collect())
    got = sorted((r["topic"], r["n"], int(r["k"] or 0)) for r in late)
    assert got == brute(rows, grace)
