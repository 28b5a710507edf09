"""Physical plans: no Python in the row path, no cartesian or nested-loop
joins, and scans read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io

import pytest

from stationpulse.plans import batch, feeds

JOBS = [name for name in dir(batch)
        if not name.startswith("_") and callable(getattr(batch, name))
        and getattr(getattr(batch, name), "__module__", "") == batch.__name__]
FEED_JOBS = ["results_feed", "result_archive", "publish_readings", "publish_alerts",
             "publish_pairs", "audit_readings", "audit_alerts", "late_rows_per_topic"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS + FEED_JOBS)
def test_plan_has_no_python_or_product(spark, sf0001, job):
    module = batch if hasattr(batch, job) else feeds
    text = plan_text(getattr(module, job)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin", "PythonUDF"):
        assert forbidden not in text, f"{job}: {forbidden}"


def test_count_reads_only_needed_columns(spark, sf0001):
    text = plan_text(batch.alerts_per_type(spark, sf0001))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "timestamp" not in line and "topic" not in line, line


def test_join_keys_on_station_and_bucket(spark, sf0001):
    text = plan_text(batch.reading_alert_pairs(spark, sf0001))
    assert "bucket" in text and "a_bucket" in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
