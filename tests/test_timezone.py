"""Hour and day buckets are UTC whatever the session time zone."""

from __future__ import annotations

from stationpulse.plans import batch
from tests.compare import canonical, spark_rows


def test_buckets_ignore_session_time_zone(spark, sf0001):
    jobs = [batch.hourly_readings_per_station, batch.daily_avg_temperature_per_station,
            batch.hourly_avg_temperature_under_red_alert]
    utc = [canonical(spark_rows(job(spark, sf0001))) for job in jobs]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = [canonical(spark_rows(job(spark, sf0001))) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc
