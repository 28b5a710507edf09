"""Relations that hold between the results of different jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationpulse.plans import batch


def test_global_red_minimum_is_least_station_minimum(spark, sf001):
    overall = batch.min_temperature_under_red_alert(spark, sf001).collect()
    per_station = batch.min_temperature_per_red_alert_station(spark, sf001)
    least = per_station.agg(F.min("min_temperature")).first()[0]
    assert len(overall) == 1 and overall[0].type == "red"
    assert overall[0].min_temperature == least
    hourly = batch.hourly_min_temperature_per_red_alert_station(spark, sf001)
    per_station_from_hourly = hourly.groupBy("station").agg(F.min("min_temperature").alias("m"))
    joined = per_station.join(per_station_from_hourly, "station", "full_outer")
    assert joined.where(F.col("m").isNull() | F.col("min_temperature").isNull()
                        | (F.col("m") != F.col("min_temperature"))).count() == 0


def test_counts_add_up(spark, sf001):
    readings = batch.ingest_readings(spark, sf001)
    with_station = readings.where(F.col("station").isNotNull()).count()
    assert batch.readings_per_station(spark, sf001).agg(F.sum("n_readings")).first()[0] == with_station
    hourly = batch.hourly_readings_per_station(spark, sf001).agg(F.sum("n_readings")).first()[0]
    assert hourly == with_station
    alerts = batch.ingest_alerts(spark, sf001)
    typed = alerts.where(F.col("type").isNotNull()).count()
    assert batch.alerts_per_type(spark, sf001).agg(F.sum("n_alerts")).first()[0] == typed
    assert batch.hourly_alerts_per_type(spark, sf001).agg(F.sum("n_alerts")).first()[0] == typed
    report = {(r.topic, r.outcome): r.n_messages
              for r in batch.payload_validation_report(spark, sf001).collect()}
    assert sum(v for (t, o), v in report.items() if t == "station-readings" and o == "valid") \
        == readings.count()


def test_mean_within_range(spark, sf001):
    rng = batch.temperature_range_per_station(spark, sf001)
    avg = batch.avg_temperature_per_station(spark, sf001)
    both = rng.join(avg, "station")
    assert both.count() == rng.count() == avg.count()
    assert both.where((F.col("avg_temperature") < F.col("min_temperature"))
                      | (F.col("avg_temperature") > F.col("max_temperature"))).count() == 0


def test_seeded_ranges_follow_their_seeds(spark, sf001):
    true = batch.temperature_range_per_location(spark, sf001)
    seeded = batch.temperature_range_per_location_seeded(spark, sf001)
    both = true.alias("t").join(seeded.alias("s"), "location")
    bad = both.where((F.col("s.min_temperature") != F.least(F.col("t.min_temperature"), F.lit(9999)))
                     | (F.col("s.max_temperature") != F.greatest(F.col("t.max_temperature"), F.lit(0))))
    assert bad.count() == 0
    assert seeded.where(F.col("max_temperature") < 0).count() == 0


def test_station_summary_matches_parts(spark, sf001):
    summary = batch.station_summary(spark, sf001)
    counts = batch.readings_per_station(spark, sf001)
    alerts = batch.alerts_per_station(spark, sf001)
    stations = counts.select("station").union(alerts.select("station")).distinct().count()
    assert summary.count() == stations
    check = summary.join(counts, "station", "left").where(
        F.coalesce(summary.n_readings, F.lit(-1)) != F.coalesce(counts.n_readings, F.lit(-1)))
    assert check.count() == 0
    red = batch.red_alerts(spark, sf001).groupBy("station").count()
    check_red = summary.join(red, "station", "left").where(
        summary.n_red_alerts != F.coalesce(F.col("count"), F.lit(0)))
    assert check_red.count() == 0


def test_pairs_per_type_counts(spark, sf001):
    per_type = {r.type: (r.n_pairs, r.n_readings)
                for r in batch.pairs_per_alert_type(spark, sf001).collect()}
    pairs = batch.reading_alert_pairs(spark, sf001)
    assert sum(p for p, _ in per_type.values()) == pairs.where(F.col("type").isNotNull()).count()
    assert per_type["red"][0] == batch.reading_red_alert_pairs(spark, sf001).count()
    assert all(n <= p for p, n in per_type.values())
