"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.frames import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the links ``a, b``.

    Every round hangs each node's larger neighbours, and then its smaller ones, under the smallest node
    beside it.  The links end as stars around the smallest nodes after a number of rounds that grows with the
    logarithm of the component size.  Minima are aggregated before they are shuffled.
    """
    edges = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while (fingerprint := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = fingerprint
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        hung = F.explode(F.array("a", "b")).alias("a")
        small = large.join(smallest(large), "a").select(hung, F.col("least").alias("b")).where("a > b").distinct()
        edges = stage(small, "links")
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def smallest(edges: DataFrame) -> DataFrame:
    """For each node on the left side of the edges, the smallest node among itself and its neighbours there."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
