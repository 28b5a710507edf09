"""Continuous jobs, run over a folder of tables.

Each function runs one continuous job over the stored topics as a stream
(with an ``availableNow`` trigger, so it processes what is there and
stops) in a fresh workspace below ``spark.checkpoint.dir``, and returns
the job's current result read back from its feed or table.  Deployed
against live topics, the same stages run with a processing-time trigger
(see :class:`ContinuousJob`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationpulse.operators import aggregates as A
from stationpulse.operators import correlate as C
from stationpulse.operators import publish as P
from stationpulse.plans import tables as T
from stationpulse.sources.messages import read_messages, stream_messages, table_path
from stationpulse.streaming import replay
from stationpulse.streaming import stages as S
from stationpulse.streaming.feed import Feed
from stationpulse.streaming.ledger import Ledger
from stationpulse.streaming.workspace import Workspace, make_folder, new_workspace

LOG = logging.getLogger("stationpulse.streams")

RESULTS_FEED = "results"
READING_COUNT_FEED = "reading_counts"
# Names of the topics that the feeds stand for.
OUTPUT_TOPICS = {RESULTS_FEED: "results", READING_COUNT_FEED: "temperature-readings"}
TOPIC_TABLES = {"readings": T.READING_MESSAGES, "alerts": T.ALERT_MESSAGES}
# Messages for each state partition that a replay hands to the join at a time;
# a million of them take about 400 MB of state in memory.
SLICE_MESSAGES = 1_000_000


class ContinuousJob:
    """The stages of the continuous jobs over one workspace.

    ``sources`` maps ``readings`` and ``alerts`` to the folder or file each
    topic is streamed from, or to a streaming DataFrame of messages such as a
    live topic.  Changed results go to two feeds, ``results`` and
    ``reading_counts``: ``feeds`` can name the folder of each (default: in the
    workspace), and ``kafka`` the options of a live topic that gets the feed's
    messages, too.  ``trigger`` is passed to every query (default
    ``availableNow``).  ``state_partitions`` sizes the state of the join and
    the aggregates when they first start (default: the session's shuffle
    partitions); it is kept in their checkpoints afterwards.  So is
    ``join_salts``, over which the join deals the readings of a station.
    ``red_only`` joins and holds red alerts alone, for a workspace whose jobs
    need no others; it is kept as well.
    """

    def __init__(self, spark: SparkSession, workspace: Workspace,
                 sources: dict[str, str | DataFrame], trigger: dict | None = None,
                 max_files_per_trigger: int | None = None,
                 state_partitions: int | None = None, feeds: dict[str, str] | None = None,
                 kafka: dict[str, dict[str, str]] | None = None, join_salts: int = 4,
                 red_only: bool = False):
        self.spark = spark
        self.feeds = feeds or {}
        self.kafka = kafka or {}
        self.ws = workspace
        self.sources = sources
        self.trigger = trigger
        self.max_files = max_files_per_trigger
        self.state_partitions = state_partitions
        self.join_salts = join_salts
        self.red_only = red_only

    # stage 1
    def ingest(self, kind: str):
        source = self.sources[kind]
        messages = stream_messages(self.spark, source, self.max_files) if isinstance(source, str) else source
        return S.start_ingest(messages, kind, self.ws.table(kind),
                              self.ws.checkpoint(f"ingest_{kind}"), self.trigger)

    def valid(self, kind: str) -> DataFrame:
        return S.read_ingested(self.spark, self.ws.table(kind), kind)

    # stage 2
    def pairs(self, trigger: dict | None = None):
        ledger = Ledger(self.spark, self.ws.table("_settings"))
        kept = ledger.read("pairs")
        if kept is None:
            kept = {"salts": self.join_salts, "red_only": self.red_only}
            ledger.write("pairs", kept)
        alerts = self.valid("alerts")
        if kept.get("red_only"):
            alerts = C.red_alerts(alerts)
        with S.state_partitions(self.spark, self.state_partitions):
            return S.start_pairs(self.valid("readings"), alerts,
                                 self.ws.table("pairs"), self.ws.checkpoint("pairs"),
                                 trigger or self.trigger, salts=kept["salts"])

    def pair_stream(self) -> DataFrame:
        return S.read_pairs(self.spark, self.ws.table("pairs"))

    # stage 3
    def feed(self, name: str = RESULTS_FEED) -> Feed:
        return Feed(self.spark, self.feeds.get(name) or self.ws.feed(name), self.kafka.get(name))

    def publish(self, name: str, results: DataFrame, feed: str = RESULTS_FEED):
        with S.state_partitions(self.spark, self.state_partitions):
            return S.start_changelog(results, self.feed(feed), name, self.ws.checkpoint(name), self.trigger)

    def latest(self, name: str, feed: str = RESULTS_FEED, hourly: bool = False) -> DataFrame:
        return self.feed(feed).latest(name).select("key", *(["window_start"] if hourly else []), "value")


def _job(spark: SparkSession, tables_dir: str, name: str, red_only: bool = False) -> ContinuousJob:
    # The join gets stored tables in slices that fit one state partition per
    # core; a deployment sizes its state for the live topics.
    # A busy station is spread by the hours of its history, so the join needs
    # no salts, each of which would hold a copy of all alerts.
    sources = {kind: table_path(tables_dir, table) for kind, table in TOPIC_TABLES.items()}
    return ContinuousJob(spark, new_workspace(spark, name), sources,
                         state_partitions=spark.sparkContext.defaultParallelism, join_salts=1, red_only=red_only)


def _hourly_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withWatermark("ts", f"{int(S.GRACE.total_seconds())} seconds")


# ------------------------------------------------------------ published results


def _hourly_text(df: DataFrame, key: str, value: str) -> DataFrame:
    return df.select(F.col(key).alias("key"), "window_start",
                     F.col(value).cast("string").alias("value"))


# Result name -> (input: readings, alerts or pairs; results of that input as
# key/value messages; feed).  Hourly results also carry ``window_start``.
PUBLISHED: dict[str, tuple[str, Callable[[DataFrame], DataFrame], str]] = {
    "readings_per_station": (
        "readings",
        lambda r: P.count_messages(A.readings_per_station(r), "station", "n_readings"),
        READING_COUNT_FEED),
    "readings_per_location": (
        "readings",
        lambda r: P.count_messages(A.readings_per_location(r), "location", "n_readings"),
        RESULTS_FEED),
    "temperature_range_per_station_seeded": (
        "readings",
        lambda r: P.range_messages(A.temperature_range_per_station(r, seeded=True), "station"),
        RESULTS_FEED),
    "temperature_range_per_location_seeded": (
        "readings",
        lambda r: P.range_messages(A.temperature_range_per_location(r, seeded=True), "location"),
        RESULTS_FEED),
    "alerts_per_station": (
        "alerts",
        lambda a: P.count_messages(A.alerts_per_station(a), "station", "n_alerts"),
        RESULTS_FEED),
    "alerts_per_type": (
        "alerts",
        lambda a: P.count_messages(A.alerts_per_type(a), "type", "n_alerts"),
        RESULTS_FEED),
    "avg_temperature_per_station": (
        "readings",
        lambda r: P.mean_messages(A.avg_temperature_per_station(r), "station"),
        RESULTS_FEED),
    "min_temperature_under_red_alert": (
        "pairs",
        lambda p: P.count_messages(A.min_temperature_per_type(C.red_alerts(p)),
                                   "type", "min_temperature"),
        RESULTS_FEED),
    "hourly_max_temperature_per_alerted_location": (
        "pairs",
        lambda p: _hourly_text(A.hourly_max_temperature_per_location(_hourly_pairs(p)),
                               "location", "max_temperature"),
        RESULTS_FEED),
    "min_temperature_per_red_alert_station": (
        "pairs",
        lambda p: P.count_messages(A.min_temperature_per_station(C.red_alerts(p)),
                                   "station", "min_temperature"),
        RESULTS_FEED),
    "hourly_avg_temperature_under_red_alert": (
        "pairs",
        lambda p: _hourly_text(A.hourly_avg_temperature_per_type(_hourly_pairs(C.red_alerts(p))),
                               "type", "avg_temperature"),
        RESULTS_FEED),
}
HOURLY = {"hourly_max_temperature_per_alerted_location", "hourly_avg_temperature_under_red_alert"}
RED_ONLY = {"min_temperature_under_red_alert", "min_temperature_per_red_alert_station",
            "hourly_avg_temperature_under_red_alert"}


def start_published(job: ContinuousJob, name: str):
    """Start the aggregate that publishes result ``name``."""
    source, results, feed = PUBLISHED[name]
    rows = job.pair_stream() if source == "pairs" else job.valid(source)
    return job.publish(name, results(rows), feed)


def deploy(job: ContinuousJob, names: list[str] | None = None) -> list:
    """Start every stage of the continuous jobs on ``job``: both ingests,
    the pairs join and the published aggregates (all, or ``names``).

    With a processing-time trigger the queries run side by side, each stage
    reading the table the previous one appends to.  Returns the started
    queries, ingests first.
    """
    names = list(PUBLISHED) if names is None else names
    # Starting a file sink creates its table folder and commit log, so each
    # downstream stream can be started right after its upstream.
    queries = [job.ingest("readings"), job.ingest("alerts")]
    if any(PUBLISHED[n][0] == "pairs" for n in names):
        queries.append(job.pairs())
    queries.extend(start_published(job, name) for name in names)
    return queries


def _ingest_both(job: ContinuousJob) -> None:
    # The two topics are ingested by independent queries; run them together.
    queries = [job.ingest("readings"), job.ingest("alerts")]
    for query in queries:
        S.run_to_end(query)


def _replay_pairs(job: ContinuousJob) -> None:
    """Ingest the stored topics of ``job`` and join them.  Long topics arrive
    in slices of event time, so that the join never holds all of them.  It goes
    on running between slices, as each start would read its state again."""
    topics = {kind: read_messages(job.spark, path) for kind, path in job.sources.items()}
    slices = replay.time_slices(list(topics.values()), SLICE_MESSAGES * job.state_partitions)
    if len(slices) == 1:
        _ingest_both(job)
        S.run_to_end(job.pairs())
        return
    job.sources = {kind: job.ws.inbox(kind) for kind in topics}
    join = None
    try:
        for piece in slices:
            for kind, messages in topics.items():
                replay.release(messages.where(piece), job.ws.inbox(kind))
            _ingest_both(job)
            join = join or job.pairs({"processingTime": "0 seconds"})
            join.processAllAvailable()
    finally:
        if join:
            join.stop()


def _replay(job: ContinuousJob, names: list[str]) -> None:
    """Run the continuous jobs ``names`` over the stored topics of ``job``."""
    if any(PUBLISHED[name][0] == "pairs" for name in names):
        _replay_pairs(job)
        _run_together([lambda name=name: start_published(job, name) for name in names])
    else:
        catch_up(job, names)


def catch_up(job: ContinuousJob, names: list[str] | None = None) -> None:
    """Bring the continuous jobs (all, or ``names``) up to date with what has
    arrived, stage by stage, and stop.  Calling it again on the same workspace
    goes on from there, also after a run that failed midway."""
    names = list(PUBLISHED) if names is None else names
    sources = {PUBLISHED[name][0] for name in names}
    topics = sorted(sources & set(TOPIC_TABLES)) if "pairs" not in sources else list(TOPIC_TABLES)
    _run_together([lambda kind=kind: job.ingest(kind) for kind in topics])
    if "pairs" in sources:
        S.run_to_end(job.pairs())
    _run_together([lambda name=name: start_published(job, name) for name in names])


def _run_together(starts: list[Callable]) -> None:
    """Start queries side by side and wait for all; if one fails, stop the rest."""
    queries = []
    try:
        for start in starts:
            queries.append(start())
        for query in queries:
            S.run_to_end(query)
    finally:
        for query in queries:
            query.stop()


def current_results(job: ContinuousJob, names: list[str] | None = None) -> DataFrame:
    """The latest message of each job, key and hour in both output topics:
    ``topic, query, key, window_start, value``."""
    parts = []
    for name in names or PUBLISHED:
        feed = PUBLISHED[name][2]
        parts.append(job.feed(feed).latest(name).select(
            F.lit(OUTPUT_TOPICS[feed]).alias("topic"), F.lit(name).alias("query"), "key", "window_start", "value"))
    return reduce(DataFrame.unionByName, parts)


def live_topic_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven continuous jobs together, each publishing to its output
    topic, and the latest message of each job, key and hour."""
    job = _job(spark, tables_dir, "live_topic_jobs")
    _replay(job, list(PUBLISHED))
    return current_results(job)


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    job = _job(spark, tables_dir, name, red_only=name in RED_ONLY)
    _replay(job, [name])
    return job.latest(name, PUBLISHED[name][2], hourly=name in HOURLY)


def readings_per_station_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running reading count per station, published to its own feed."""
    return _published(spark, tables_dir, "readings_per_station")


def readings_per_location_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running reading count per location, published to the results feed."""
    return _published(spark, tables_dir, "readings_per_location")


def temperature_range_per_station_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running seeded range per station as ``' Min:<min> Max:<max>'``."""
    return _published(spark, tables_dir, "temperature_range_per_station_seeded")


def temperature_range_per_location_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running seeded range per location as ``' Min:<min> Max:<max>'``."""
    return _published(spark, tables_dir, "temperature_range_per_location_seeded")


def alerts_per_station_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running alert count per station."""
    return _published(spark, tables_dir, "alerts_per_station")


def alerts_per_type_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running alert count per type."""
    return _published(spark, tables_dir, "alerts_per_type")


def avg_temperature_per_station_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean temperature per station as Java double text."""
    return _published(spark, tables_dir, "avg_temperature_per_station")


def min_temperature_under_red_alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest temperature near any red alert, keyed ``red``."""
    return _published(spark, tables_dir, "min_temperature_under_red_alert")


def hourly_max_temperature_per_alerted_location_stream(spark: SparkSession,
                                                       tables_dir: str) -> DataFrame:
    """Hourly highest temperature per reading location near alerts of any type."""
    return _published(spark, tables_dir, "hourly_max_temperature_per_alerted_location")


def min_temperature_per_red_alert_station_stream(spark: SparkSession,
                                                 tables_dir: str) -> DataFrame:
    """Lowest temperature per station near its red alerts."""
    return _published(spark, tables_dir, "min_temperature_per_red_alert_station")


def hourly_avg_temperature_under_red_alert_stream(spark: SparkSession,
                                                  tables_dir: str) -> DataFrame:
    """Hourly mean over red pairs, keyed ``red``, as Java double text."""
    return _published(spark, tables_dir, "hourly_avg_temperature_under_red_alert")


def stream_results_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the shared results continuously, archive each message of their
    feed as text meanwhile, and return the archived lines: ``line``.  A result
    that changes is archived again; a restarted archive goes on where it
    stopped."""
    job = _job(spark, tables_dir, "results_archive")
    _replay_pairs(job)
    first, *others = (start_published(job, name) for name, (_, _, feed) in PUBLISHED.items() if feed == RESULTS_FEED)
    S.run_to_end(first)
    # The archive can follow the feed as soon as its folder is there.
    make_folder(spark, job.ws.feed())
    make_folder(spark, job.ws.table("archive"))
    archive = S.start_archive(spark, job.ws.feed(), job.ws.table("archive"), job.ws.checkpoint("archive"),
                              {"processingTime": "1 second"})
    try:
        for query in others:
            S.run_to_end(query)
        archive.processAllAvailable()
    finally:
        archive.stop()
    return spark.read.text(job.ws.table("archive")).withColumnRenamed("value", "line")


def reading_rejects_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the reading topic continuously and return the messages set
    aside on the way: ``partition, offset, key, value, reason``.  They lie
    beside the valid readings in one table, so each message is in it once."""
    job = _job(spark, tables_dir, "reading_rejects")
    S.run_to_end(job.ingest("readings"))
    return (spark.read.schema(S.INGESTED_READING_SCHEMA).parquet(job.ws.table("readings"))
            .where("outcome <> 'valid'")
            .selectExpr("partition", "offset", "key", "value", "outcome AS reason"))


def stream_reading_alert_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs table a continuous join appends to."""
    job = _job(spark, tables_dir, "stream_reading_alert_pairs")
    _replay_pairs(job)
    return spark.read.schema(S.PAIR_SCHEMA).parquet(job.ws.table("pairs"))


# ------------------------------------------------------------ late data and restarts


def hourly_count_with_grace(job: ContinuousJob, name: str = "hourly_readings",
                            grace: timedelta = S.GRACE):
    """Start the hourly reading count that keeps an hour open ``grace``
    past its end and drops readings that arrive later."""
    readings = job.valid("readings").withWatermark("ts", f"{int(grace.total_seconds())} seconds")
    counts = (readings.groupBy(F.window("ts", A.HOUR).alias("window"))
              .agg(F.count(F.lit(1)).alias("n_readings"))
              .select(F.lit("all").alias("key"), F.col("window.start").alias("window_start"),
                      F.col("n_readings").cast("string").alias("value")))
    return job.publish(name, counts, feed="late_data")


def dropped_readings(job: ContinuousJob, name: str = "hourly_readings") -> int:
    """Valid readings ingested so far that no hour has counted, which are
    those that came later than the grace allows."""
    valid = (job.spark.read.schema(S.INGESTED_READING_SCHEMA).parquet(job.ws.table("readings"))
             .where("outcome = 'valid'").count())
    counted = job.latest(name, feed="late_data", hourly=True).agg(F.sum(F.col("value").cast("bigint"))).first()[0]
    return valid - (counted or 0)


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly reading counts with a 24-hour grace; the number of readings
    dropped as late is logged and stored beside the feed."""
    job = _job(spark, tables_dir, "stream_late_data")
    S.run_to_end(job.ingest("readings"))
    S.run_to_end(hourly_count_with_grace(job))
    dropped = dropped_readings(job)
    LOG.info("readings dropped as late: %d", dropped)
    spark.createDataFrame([(dropped,)], "dropped_late bigint").write.mode("overwrite").json(
        job.ws.feed("late_data_metrics"))
    return (job.latest("hourly_readings", feed="late_data", hourly=True)
            .select("window_start", F.col("value").cast("bigint").alias("n_readings")))


def resume_count(spark: SparkSession, job: ContinuousJob) -> DataFrame:
    """One run of the per-station count on ``job``: ingest what arrived,
    update the counts, stop.  Calling it again continues from the
    checkpoints, counting only what arrived since."""
    S.run_to_end(job.ingest("readings"))
    S.run_to_end(start_published(job, "readings_per_station"))
    return (job.latest("readings_per_station", READING_COUNT_FEED)
            .select(F.col("key").alias("station"), F.col("value").cast("bigint").alias("n_readings")))


def stream_resume(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Per-station count by a job stopped and restarted ``runs`` times, with
    a new arrival-ordered slice of the reading topic released before each
    run; ends equal to the batch count over the whole topic."""
    ws = new_workspace(spark, "stream_resume")
    job = ContinuousJob(spark, ws, {"readings": ws.inbox("readings")},
                        state_partitions=spark.sparkContext.defaultParallelism)
    messages = read_messages(spark, table_path(tables_dir, T.READING_MESSAGES))
    result = None
    for piece in replay.arrival_slices(messages, runs):
        replay.release(piece, ws.inbox("readings"))
        result = resume_count(spark, job)
    return result


def late_drop_count(spark: SparkSession, workspace: Workspace) -> int:
    """The number of readings a late-data run dropped, as stored by it."""
    row = spark.read.json(workspace.feed("late_data_metrics")).first()
    return int(row["dropped_late"]) if row else 0
