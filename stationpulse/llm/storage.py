"""Intermediate results in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stationpulse.session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it from
    there, so that later steps neither compute it again nor depend on an
    executor that may be lost."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder, not yet made, for the files of one run."""
    return f"{shared_dir(spark)}/stationpulse/{name}/{uuid.uuid4().hex}"


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.  Spark
    knows the size of such a table before it plans a join."""
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
