"""Folder layout of a continuous job: its tables, feeds and checkpoints."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from stationpulse.session import shared_dir


@dataclass(frozen=True)
class Workspace:
    """Where one deployment of the continuous jobs keeps its state.

    ``root`` must be shared storage that every executor and a restarted
    driver can reach.  Each streaming query gets its own checkpoint folder,
    so queries resume independently.
    """

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def feed(self, name: str = "results") -> str:
        return f"{self.root}/feeds/{name}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def inbox(self, topic: str) -> str:
        return f"{self.root}/inbox/{topic}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """A fresh workspace for one run of ``job`` below the session's shared
    checkpoint folder (``spark.checkpoint.dir``)."""
    return Workspace(f"{shared_dir(spark)}/stationpulse/{job}/{uuid.uuid4().hex}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, if it isn't there, in the file system that holds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(location)
