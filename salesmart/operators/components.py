"""Connected groups of keys of any ordered type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """``key`` and ``group``, the least key reachable from it, for every key of
    a link.

    ``links`` has columns ``a`` and ``b`` of one type; links with a null or
    from a key to itself connect nothing.  Each pass points all neighbours of a
    key to the least of them, first the greater ones and then the others, so
    that long chains fold up in few passes.  The least neighbours are stored
    before they meet the links again, so Spark can split the links of a key
    that has very many.
    """
    forward = links.where("a <> b").select("a", "b")
    edges = forward.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        near = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")).checkpoint()
        outer = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        least = outer.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
        inner = outer.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = inner.union(least.toDF("a", "b")).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("a").alias("key"), F.col("b").alias("group"))
    return members.union(edges.select(F.col("b").alias("key"), F.col("b").alias("group")).distinct())
