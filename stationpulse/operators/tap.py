"""Taps: count the rows passing a point of a plan without changing them.

A tap is ``DataFrame.observe``: the counts are computed by the tasks as
rows stream through, merged on the driver when the action (or the
micro-batch) finishes, and reported in the streaming query progress under
``observedMetrics``.  Nothing is collected and no extra job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stationpulse.functions.payload import VALID


def tap_outcomes(decoded: DataFrame, name: str | Observation) -> DataFrame:
    """Count decoded messages: ``messages``, ``valid`` and ``rejected``."""
    is_valid = F.col("outcome") == F.lit(VALID)
    return decoded.observe(name,
                           F.count(F.lit(1)).alias("messages"),
                           F.count(F.when(is_valid, 1)).alias("valid"),
                           F.count(F.when(~is_valid, 1)).alias("rejected"))


def tap_rows(df: DataFrame, name: str | Observation) -> DataFrame:
    """Count the rows passing: ``rows``."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))
