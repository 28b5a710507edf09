"""A ledger: what jobs have finished, kept beside their output.

Each entry is one small JSON file that is replaced as a whole, so a reader or
a restarted job sees either the state before a step or the state after it.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None if it isn't there."""
    jvm = spark._jvm
    location = jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(location):
        return None
    stream = system.open(location)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file beside ``path`` and move it there in one step."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, written = hadoop.Path(path), hadoop.Path(f"{path}.next")
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = system.create(written, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(system.makeQualified(written), system.makeQualified(target), overwrite)


class Ledger:
    """Entries by name in one folder.  Only one job at a time may write an
    entry; jobs with different entries share a ledger freely."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> dict | None:
        text = read_text(self.spark, f"{self.folder}/{name}.json")
        return None if text is None else json.loads(text)

    def write(self, name: str, entry: dict) -> None:
        replace_text(self.spark, f"{self.folder}/{name}.json", json.dumps(entry))
