"""Publishing jobs: messages, the shared results feed, its text archive and
the audit logs, plus the late-arrival report.

The results feed gathers ten results in one table.  Computing the ten
queries separately would decode the reading topic five times and join the
topics four times.  Here the readings are decoded once for all per-station
and per-location results (one aggregate over the grouping sets
``(station)`` and ``(location)``), the alerts once for the per-station and
per-type counts, and the topics are joined once, with red-only aggregates
taken as filtered aggregates over the same pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions import text as X
from stationpulse.operators import aggregates as A
from stationpulse.operators import correlate as C
from stationpulse.operators import lateness
from stationpulse.operators import publish as P
from stationpulse.plans import tables as T
from stationpulse.plans.ingest_tables import ingested_valid, read_ingested_valid
from stationpulse.sinks.files import append_text, write_feed, write_messages
from stationpulse.streaming.workspace import new_workspace

FEED_COLUMNS = ["query", "key", "window_start", "value"]

# Queries whose results make up the shared results feed.
FEED_QUERIES = (
    "readings_per_location",
    "temperature_range_per_station_seeded",
    "temperature_range_per_location_seeded",
    "alerts_per_station",
    "alerts_per_type",
    "min_temperature_under_red_alert",
    "hourly_max_temperature_per_alerted_location",
    "min_temperature_per_red_alert_station",
    "avg_temperature_per_station",
    "hourly_avg_temperature_under_red_alert",
)


def _entry(query: str, key: Column, value: Column, window_start: Column | None = None) -> Column:
    return F.struct(F.lit(query).alias("query"), key.cast("string").alias("key"),
                    (window_start if window_start is not None
                     else F.lit(None).cast("timestamp")).alias("window_start"),
                    value.alias("value"))


def _fan_out(aggregated: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn each aggregated row into the feed rows it contributes.

    Every entry is null unless it applies to the row's grouping set; one
    explode emits the applicable ones.  Each aggregate is thus computed
    once and read once, whatever number of results it feeds.
    """
    return (aggregated.select(F.explode(F.array(*entries)).alias("entry"))
            .where(F.col("entry").isNotNull())
            .select("entry.*"))


def results_feed_from(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """The shared results feed: ``query, key, window_start, value``."""
    station_seed = A.STATION_RANGE_SEED
    location_seed = A.LOCATION_RANGE_SEED

    # One pass over the readings: grouping sets (station) and (location).
    per_reading_key = (readings.select("station", "location", "temperature")
                       .groupingSets([["station"], ["location"]], "station", "location")
                       .agg(F.count(F.lit(1)).alias("n"),
                            F.min("temperature").alias("lo"),
                            F.max("temperature").alias("hi"),
                            F.avg("temperature").alias("mean"),
                            F.grouping("station").alias("by_location")))
    station_row = (F.col("by_location") == 0) & F.col("station").isNotNull()
    location_row = (F.col("by_location") == 1) & F.col("location").isNotNull()
    reading_rows = _fan_out(per_reading_key, [
        F.when(location_row, _entry("readings_per_location", F.col("location"),
                                    X.integer_text(F.col("n")))),
        F.when(station_row, _entry(
            "temperature_range_per_station_seeded", F.col("station"),
            X.range_text(F.least("lo", F.lit(station_seed[0])),
                         F.greatest("hi", F.lit(station_seed[1]))))),
        F.when(location_row, _entry(
            "temperature_range_per_location_seeded", F.col("location"),
            X.range_text(F.least("lo", F.lit(location_seed[0])),
                         F.greatest("hi", F.lit(location_seed[1]))))),
        F.when(station_row, _entry("avg_temperature_per_station", F.col("station"),
                                   X.double_text(F.col("mean")))),
    ])

    # One pass over the alerts: grouping sets (station) and (type).
    per_alert_key = (alerts.select("station", "type")
                     .groupingSets([["station"], ["type"]], "station", "type")
                     .agg(F.count(F.lit(1)).alias("n"),
                          F.grouping("station").alias("by_type")))
    alert_rows = _fan_out(per_alert_key, [
        F.when((F.col("by_type") == 0) & F.col("station").isNotNull(),
               _entry("alerts_per_station", F.col("station"), X.integer_text(F.col("n")))),
        F.when((F.col("by_type") == 1) & F.col("type").isNotNull(),
               _entry("alerts_per_type", F.col("type"), X.integer_text(F.col("n")))),
    ])

    return (reading_rows.unionByName(alert_rows)
            .unionByName(pair_results(C.reading_alert_pairs(readings, alerts))))


def pair_results(pairs: DataFrame) -> DataFrame:
    """The feed rows of the four results that are taken from reading/alert
    pairs.  Red-only results are filtered aggregates over the same pairs."""
    pairs = pairs.select("station", "location", "temperature", "type",
                         F.window("ts", A.HOUR).start.alias("hour"))
    is_red = F.col("type") == F.lit(C.RED)
    per_pair_key = (pairs
                    .groupingSets([["location", "hour"], ["station"], ["hour"], []],
                                  "location", "station", "hour")
                    .agg(F.max("temperature").alias("max_all"),
                         F.min(F.when(is_red, F.col("temperature"))).alias("min_red"),
                         F.avg(F.when(is_red, F.col("temperature"))).alias("avg_red"),
                         F.count(F.when(is_red, 1)).alias("n_red"),
                         F.grouping_id("location", "station", "hour").alias("set_id")))
    # grouping_id bits, high to low: location, station, hour (1 = rolled up).
    set_id = F.col("set_id")
    has_red = F.col("n_red") > 0
    red_key = F.lit(C.RED)
    return _fan_out(per_pair_key, [
        F.when((set_id == 7) & has_red, _entry("min_temperature_under_red_alert", red_key,
                                               X.integer_text(F.col("min_red")))),
        F.when((set_id == 2) & F.col("location").isNotNull(),
               _entry("hourly_max_temperature_per_alerted_location", F.col("location"),
                      X.integer_text(F.col("max_all")), F.col("hour"))),
        F.when((set_id == 5) & has_red, _entry("min_temperature_per_red_alert_station",
                                               F.col("station"),
                                               X.integer_text(F.col("min_red")))),
        F.when((set_id == 6) & has_red, _entry("hourly_avg_temperature_under_red_alert",
                                               red_key, X.double_text(F.col("avg_red")),
                                               F.col("hour"))),
    ])


def results_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ten results, rendered as key/value text, as one feed table
    partitioned by query, and return it.  Each topic is decoded once."""
    feed = results_feed_from(ingested_valid(spark, tables_dir, "readings"), ingested_valid(spark, tables_dir, "alerts"))
    path = new_workspace(spark, "results_feed").feed()
    write_feed(feed, path)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def _published(messages: DataFrame, job: str) -> DataFrame:
    """Write messages to new files and return what was written."""
    path = new_workspace(messages.sparkSession, job).table("messages")
    write_messages(messages, path)
    return messages.sparkSession.read.schema(messages.schema).parquet(path)


def _logged(lines: DataFrame, job: str, echo: bool = False) -> DataFrame:
    """Append lines to new text files and return them."""
    append_text(lines, new_workspace(lines.sparkSession, job).table("text"), echo)
    return lines


def result_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the results feed as text lines ``<key> => <value>``, which also
    go to the job log."""
    return _logged(P.archive_lines(results_feed(spark, tables_dir)), "result_archive", echo=True)


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid readings as keyed JSON messages."""
    return _published(P.reading_messages_out(T.readings(spark, tables_dir)), "publish_readings")


def publish_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish valid alerts as keyed JSON messages."""
    return _published(P.alert_messages_out(T.alerts(spark, tables_dir)), "publish_alerts")


def publish_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish reading/alert pairs as keyed JSON messages with the pair time."""
    return _published(P.pair_messages_out(
        C.reading_alert_pairs(T.readings(spark, tables_dir), T.alerts(spark, tables_dir))), "publish_pairs")


def audit_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log one audit line per valid reading to text files."""
    return _logged(P.reading_audit_lines(ingested_valid(spark, tables_dir, "readings")), "audit_readings")


def audit_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log one audit line per valid alert to text files."""
    return _logged(P.alert_audit_lines(ingested_valid(spark, tables_dir, "alerts")), "audit_alerts")


def late_rows_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and late messages (over 24 h behind) per topic."""
    return lateness.late_rows_per_topic(T.reading_messages(spark, tables_dir),
                                        T.alert_messages(spark, tables_dir))


def results_feed_from_ingested(spark: SparkSession, readings_table: str,
                               alerts_table: str) -> DataFrame:
    """The results feed over topics already decoded into ingested tables
    (see :mod:`stationpulse.plans.ingest_tables`): no JSON is parsed, and
    partition pruning reads only the ``outcome=valid`` rows."""
    return results_feed_from(read_ingested_valid(spark, readings_table, "readings"),
                             read_ingested_valid(spark, alerts_table, "alerts"))
