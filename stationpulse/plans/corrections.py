"""Corrections of published results by messages that came too late for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.operators import correlate, lateness
from stationpulse.plans import tables
from stationpulse.plans.feeds import FEED_COLUMNS, pair_results
from stationpulse.plans.ingest_tables import ingested_valid
from stationpulse.sinks.files import write_feed, write_messages
from stationpulse.streaming.workspace import new_workspace


def late_result_corrections(spark: SparkSession, tables_dir: str, feed_path: str | None = None) -> DataFrame:
    """The results from reading/alert pairs that change once late messages
    count: ``query, key, window_start, timely_value, corrected_value``.

    Messages over 24 hours behind are written to a table of late messages.  The
    corrected values are appended to the results feed at ``feed_path``, or to
    a new one below the shared folder.  The topics are joined once; pairs with
    a late side are marked.
    """
    space = new_workspace(spark, "late_result_corrections")

    def marked(kind: str, messages: DataFrame) -> DataFrame:
        write_messages(lateness.late_messages(messages), space.table(f"late_{kind}"))
        late = (spark.read.schema(messages.schema).parquet(space.table(f"late_{kind}"))
                .select("partition", "offset", F.lit(True).alias("late")).distinct())
        return (ingested_valid(spark, tables_dir, kind).join(late, ["partition", "offset"], "left")
                .withColumn("late", F.coalesce("late", F.lit(False))))

    joined = correlate.match(marked("readings", tables.reading_messages(spark, tables_dir)),
                             marked("alerts", tables.alert_messages(spark, tables_dir)), mark="late")
    joined.write.parquet(space.table("pairs"))
    pairs = spark.read.schema(joined.schema).parquet(space.table("pairs"))

    timely = pair_results(pairs.where("NOT late")).select(
        F.col("query").alias("q"), F.col("key").alias("k"), F.col("window_start").alias("w"), F.col("value").alias("timely_value"))
    changed = (pair_results(pairs)
               .join(timely, (F.col("query") == F.col("q")) & (F.col("key") == F.col("k"))
                     & F.col("window_start").eqNullSafe(F.col("w")), "left")
               .where(~F.col("value").eqNullSafe(F.col("timely_value")))
               .select("query", "key", "window_start", "timely_value", F.col("value").alias("corrected_value")))
    changed.write.parquet(space.table("corrections"))
    corrections = spark.read.schema(changed.schema).parquet(space.table("corrections"))
    write_feed(corrections.withColumnRenamed("corrected_value", "value").select(*FEED_COLUMNS), feed_path or space.feed(), mode="append")
    return corrections
