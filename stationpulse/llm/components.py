"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stationpulse.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """Find the smallest node that each linked node can reach.

    ``links`` has two columns of node ids; direction, repeats and links of a
    node with itself make no difference.  Returns node and component, with a
    row for each node that can reach a smaller one.

    Every round points the larger neighbours of each node at its smallest
    neighbour, then the smaller neighbours at the smallest of them, until only
    stars are left.  The number of rounds grows with the logarithm of the
    longest chain, and the table never outgrows the links.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                  .filter("node > component").distinct())
    while not _only_stars(edges):
        least = (edges.unionAll(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
                 .groupBy(F.col("node").alias("component")).agg(F.min("component").alias("least")))
        larger = edges.join(least, "component").select("node", F.least("component", "least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = saved(smaller.unionAll(least).filter("node > component").distinct())
    return edges


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node points at one other, which points at none."""
    roles = edges.select("node", F.lit(1).alias("points")).unionAll(edges.select("component", F.lit(0)).distinct())
    return roles.groupBy("node").agg(F.sum("points").alias("points"), F.count("*").alias("roles")).filter(
        "points > 0 AND roles > 1").isEmpty()
