"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node id reachable from every linked node.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``, one row per node of a link.  Each pass points every node
    and its neighbours to the smallest neighbour, once among larger and once
    among smaller ids, until the links form stars.  A node with very many
    links is only ever reduced to a minimum, which combines before the
    shuffle.  Every pass is checkpointed, so a lost executor costs one pass.
    """

    def both(e: DataFrame) -> DataFrame:
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def larger_to_least(e: DataFrame) -> DataFrame:
        near = both(e)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        return near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()

    def smaller_to_least(e: DataFrame) -> DataFrame:
        least = e.groupBy("a").agg(F.min("b").alias("m"))
        moved = e.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(least.select("a", F.col("m").alias("b"))).distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        edges = smaller_to_least(larger_to_least(edges)).checkpoint()
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
