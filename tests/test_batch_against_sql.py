"""Every batch job equals its SQL statement on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stationpulse.plans import batch, feeds, incidents
from stationpulse.plans.expected_sql import BY_JOB
from tests.compare import assert_same


def _job(name):
    return next(getattr(plan, name) for plan in (batch, feeds, incidents) if hasattr(plan, name))


@pytest.mark.parametrize("job", sorted(BY_JOB))
def test_job_matches_sql(spark, sf001, job):
    df = _job(job)(spark, sf001)
    assert_same(df, sf001, BY_JOB[job])


@pytest.mark.parametrize("job", ["ingest_readings", "reading_payload_rejects",
                                 "alert_payload_rejects", "reading_alert_pairs",
                                 "station_summary", "hourly_avg_temperature_under_red_alert",
                                 "pairs_per_alert_type", "late_rows_per_topic",
                                 "audit_alerts", "payload_validation_report",
                                 "reading_history", "alert_episodes", "station_outages",
                                 "station_location_changes", "suspect_readings",
                                 "alerts_with_last_reading", "red_alert_confirmation", "station_bias"])
def test_job_matches_sql_on_odd_tables(spark, job):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    df = _job(job)(spark, odd)
    assert_same(df, odd, BY_JOB[job])
