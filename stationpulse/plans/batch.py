"""Batch jobs over stored history.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
work stays lazy until the caller writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationpulse.operators import aggregates as A
from stationpulse.operators import correlate as C
from stationpulse.operators import ingest
from stationpulse.plans import tables as T
from stationpulse.plans.ingest_tables import ingested_valid

# ---------------------------------------------------------------- ingest


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reading topic as a typed table with its rejects set apart,
    and return the valid readings: ``station, ts, temperature, location,
    partition, offset``."""
    return ingested_valid(spark, tables_dir, "readings")


def ingest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the alert topic as a typed table with its rejects set apart, and
    return the valid alerts: ``station, ts, type, location, partition,
    offset``."""
    return ingested_valid(spark, tables_dir, "alerts")


def reading_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading messages set aside: ``partition, offset, key, value, reason``."""
    return ingest.reading_rejects(T.reading_messages(spark, tables_dir))


def alert_payload_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert messages set aside: ``partition, offset, key, value, reason``."""
    return ingest.alert_rejects(T.alert_messages(spark, tables_dir))


def payload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and outcome: ``topic, outcome, n_messages``."""
    return ingest.validation_report(T.reading_messages(spark, tables_dir),
                                    T.alert_messages(spark, tables_dir))


# ---------------------------------------------------------------- correlation


def red_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid alerts whose type is exactly ``red``."""
    return C.red_alerts(T.alerts(spark, tables_dir))


def reading_alert_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings paired with alerts of any type within one hour."""
    return C.reading_alert_pairs(T.readings(spark, tables_dir), T.alerts(spark, tables_dir))


def reading_red_alert_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings paired with red alerts within one hour."""
    return C.reading_red_alert_pairs(T.readings(spark, tables_dir), T.alerts(spark, tables_dir))


# ---------------------------------------------------------------- single-stream aggregates


def readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station."""
    return A.readings_per_station(T.readings(spark, tables_dir))


def readings_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per reported location."""
    return A.readings_per_location(T.readings(spark, tables_dir))


def temperature_range_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True temperature extremes per station."""
    return A.temperature_range_per_station(T.readings(spark, tables_dir))


def temperature_range_per_station_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station range folded from the starting values 999 and 0."""
    return A.temperature_range_per_station(T.readings(spark, tables_dir), seeded=True)


def temperature_range_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True temperature extremes per reported location."""
    return A.temperature_range_per_location(T.readings(spark, tables_dir))


def temperature_range_per_location_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location range folded from the starting values 9999 and 0."""
    return A.temperature_range_per_location(T.readings(spark, tables_dir), seeded=True)


def alerts_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every type per station."""
    return A.alerts_per_station(T.alerts(spark, tables_dir))


def alerts_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per exact type text."""
    return A.alerts_per_type(T.alerts(spark, tables_dir))


def avg_temperature_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per station."""
    return A.avg_temperature_per_station(T.readings(spark, tables_dir))


def hourly_readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station and hour."""
    return A.hourly_readings_per_station(T.readings(spark, tables_dir))


def hourly_alerts_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per type and hour."""
    return A.hourly_alerts_per_type(T.alerts(spark, tables_dir))


def hourly_temperature_range_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature extremes per location and hour."""
    return A.hourly_temperature_range_per_location(T.readings(spark, tables_dir))


def daily_avg_temperature_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and extremes per station and UTC day."""
    return A.daily_temperature_per_station(T.readings(spark, tables_dir))


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overview row per station with readings or alerts."""
    return A.station_summary(T.readings(spark, tables_dir), T.alerts(spark, tables_dir))


# ---------------------------------------------------------------- pair aggregates


def _red_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.reading_red_alert_pairs(T.readings(spark, tables_dir), T.alerts(spark, tables_dir))


def min_temperature_under_red_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature within an hour of any red alert: one row or none."""
    return A.min_temperature_per_type(_red_pairs(spark, tables_dir))


def hourly_max_temperature_per_alerted_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature per reading location and pair hour, near alerts of any type."""
    return A.hourly_max_temperature_per_location(
        C.reading_alert_pairs(T.readings(spark, tables_dir), T.alerts(spark, tables_dir)))


def min_temperature_per_red_alert_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature per station near its red alerts."""
    return A.min_temperature_per_station(_red_pairs(spark, tables_dir))


def hourly_avg_temperature_under_red_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per pair hour over all red pairs."""
    return A.hourly_avg_temperature_per_type(_red_pairs(spark, tables_dir))


def hourly_min_temperature_per_red_alert_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature per station and pair hour near red alerts."""
    return A.hourly_min_temperature_per_station(_red_pairs(spark, tables_dir))


def pairs_per_alert_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and distinct paired readings per alert type."""
    pairs = C.match(T.readings(spark, tables_dir), T.alerts(spark, tables_dir),
                    with_reading_id=True)
    return A.pairs_per_alert_type(pairs)


def hourly_red_alert_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reading hour, the valid readings and how many of them lie within
    an hour of a red alert of their station."""
    readings = T.readings(spark, tables_dir)
    covered = C.readings_near_alerts(readings, C.red_alerts(T.alerts(spark, tables_dir)))
    return A.hourly_alert_coverage(readings, covered)
