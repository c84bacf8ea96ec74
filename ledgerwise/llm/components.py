"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it reaches.

    ``links`` has columns ``a`` and ``b``. Every node points at a smaller neighbour or at
    itself. Each pass lets both ends of a link pull the other's current root down to the
    smaller root, then follows the pointers one step further, so the distance to the
    root about halves per pass. Both steps are grouped minimums with map-side partial
    aggregation, so a node with very many links does not load one task. Each pass is
    written to the shared folder; nothing but one number per pass reaches the driver.
    """
    both = stored(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    roots = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")), "roots"
    )
    while True:
        at_a = roots.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        at_b = roots.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        ends = both.join(at_a, "a").join(at_b, "b").where("root_b < root_a")
        pulls = ends.select(F.col("a").alias("node"), F.col("root_b").alias("root")).union(
            ends.select(F.col("root_a").alias("node"), F.col("root_b").alias("root"))
        )
        pulled = roots.union(pulls).groupBy("node").agg(F.min("root").alias("root"))
        onward = pulled.select(F.col("node").alias("root"), F.col("root").alias("next"))
        jumped = pulled.join(onward, "root").select("node", F.least("root", "next").alias("root"))
        before = roots.withColumnRenamed("root", "before")
        after = stored(jumped.join(before, "node"), "roots")
        if after.where("root <> before").isEmpty():
            return after.select("node", F.col("root").alias("component"))
        roots = after.select("node", "root")
