"""A daily history of readings that is kept up to date.

The history is a table of days.  An update reads only messages that it hasn't
had, and writes only the days that these touch: days with earlier readings are
merged into a new folder, and then one ledger entry switches to the new folders
and notes the offsets.  So an update that fails midway leaves the history as it
was, and one without new messages changes no file.

    update=<n>/day=<yyyy-mm-dd>/    new readings, or a day merged with them
    _ledger/history.json            the folder of each day; the offsets done
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.functions.timebuckets import utc_day
from stationpulse.operators import ingest
from stationpulse.operators.incidents import distinct_readings
from stationpulse.streaming.ledger import Ledger

HISTORY_SCHEMA = "station string, ts timestamp, temperature int, location string, n_messages long"


def new_messages(messages: DataFrame, offsets: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """A topic's messages beyond the ``offsets`` done of each partition, and
    the offsets that these reach (empty if there are no such messages)."""
    log = F.concat_ws("/", "topic", "partition")
    done = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair)).cast("map<string,bigint>")
    new = messages.where(F.col("offset") > F.coalesce(F.try_element_at(done, log), F.lit(-1)))
    # One row for each partition of the topic.
    reached = {r[0]: r[1] for r in new.groupBy(log).agg(F.max("offset")).collect()}
    if not reached:
        return new, reached
    # Messages that arrive from now on are left to the next update.
    until = F.create_map(*(F.lit(x) for pair in reached.items() for x in pair))
    return new.where(F.col("offset") <= F.try_element_at(until, log)), reached


class ReadingHistory:
    """The history at ``path``; one job at a time may update it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = Ledger(spark, f"{self.path}/_ledger")

    def _entry(self) -> dict:
        return self.ledger.read("history") or {"updates": 0, "offsets": {}, "days": {}}

    def update(self, messages: DataFrame) -> bool:
        """Add the readings of a topic's new messages; False if there are none.

        Offsets rise within a partition of the topic, so new messages are those
        beyond the offsets done.  A message that is delivered again after an
        update had it doesn't count once more.
        """
        entry = self._entry()
        new, reached = new_messages(messages, entry["offsets"])
        if not reached:
            return False
        fresh = distinct_readings(ingest.valid_readings(new))

        number = entry["updates"] + 1
        added = self._write(fresh, f"{self.path}/update={number}")
        again = {day: folder for day, folder in added.items() if day in entry["days"]}
        if again:
            both = self._read([*again.values(), *(entry["days"][day] for day in again)])
            merged = both.groupBy("station", "ts", "temperature", "location").agg(F.sum("n_messages").alias("n_messages"))
            added |= self._write(merged, f"{self.path}/update={number}/merged")
        self.ledger.write("history", {
            "updates": number, "offsets": entry["offsets"] | reached, "days": entry["days"] | added})
        return True

    def _write(self, readings: DataFrame, folder: str) -> dict[str, str]:
        """Write readings by day; the folder of each day."""
        by_day = readings.withColumn("day", utc_day(F.col("ts")).cast("string"))
        by_day.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
        written = self.spark.read.schema(f"{HISTORY_SCHEMA}, day string").parquet(folder).select("day").distinct()
        return {r["day"]: f"{folder}/day={r['day']}" for r in written.collect()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(*folders)

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Distinct readings with the number of messages that carried each, of
        all days or of those from ``first`` to ``last``; other days' files
        aren't opened."""
        days = self._entry()["days"]
        return self._read([folder for day, folder in sorted(days.items())
                           if (first is None or day >= first.isoformat()) and (last is None or day <= last.isoformat())])
