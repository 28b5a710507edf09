"""Bounded samples to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stationpulse.llm.storage import saved


def even_sample(rows: DataFrame, label: str, number: int) -> DataFrame:
    """Draw ``number`` rows at most, always the same ones, with about as many
    of each label; a label that has fewer gives all, and others fill up.

    ``rows`` has doc_id and the column ``label``, which is never null.  A hash
    of doc_id tells about where a row stands among those of its label, and the
    first of all labels are taken.
    """
    sizes = rows.groupBy(label).agg(F.count("*").alias("size"))
    place = (F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) * F.col("size")
    # One row for each label.
    return saved(rows.join(F.broadcast(sizes), label).orderBy(place, "doc_id").limit(number).select(*rows.columns))
