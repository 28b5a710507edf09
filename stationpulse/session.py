"""Spark session settings and shared-storage lookup."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job of the library is tuned for.  Adaptive execution
# re-plans joins and aggregates from measured sizes: it turns a join into a
# broadcast only when the measured side is under the broadcast threshold,
# splits skewed join partitions (one station may send a third of all
# readings) and coalesces small shuffle partitions.  Streaming state lives
# in RocksDB off the JVM heap, so join state for a busy station does not
# pressure garbage collection; changelog checkpointing commits only the
# changes of each micro-batch.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "stationpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's recommended settings.

    ``conf`` entries override the defaults.  On a cluster, leave ``master``
    unset so that the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    It comes from ``spark.checkpoint.dir`` (or a checkpoint directory set on
    the SparkContext).  Streaming checkpoints and intermediate tables of the
    library live below it, so that every executor and a restarted driver see
    them.  Only a session on one machine may leave it unset; it then gets a
    temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationpulse-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints and work tables in the session configuration")
    return configured.rstrip("/")
