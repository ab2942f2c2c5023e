"""Connected components of large graphs, found by distributed star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.storage import write_step


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node with a link to another.

    ``links`` has the columns ``a`` and ``b`` in any order, repeated links and loops allowed.
    Every round ties the neighbours of each node to the smallest of them, first the larger
    ones, then the smaller ones, until nothing changes; the number of rounds grows with
    the logarithm of the longest path. Rounds are written below ``folder``, which every executor reaches.
    """
    def keep(edges: DataFrame, name: str) -> DataFrame:
        return write_step(spark, edges.where("a <> b").distinct(), f"{folder}/{name}")

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # ``a`` is the larger end of each link.
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before, number = None, 0
    while before != (before := state(edges)):
        number += 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = keep(larger, f"larger-{number}")
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = keep(smaller.union(least.select("a", F.col("least").alias("b"))), f"smaller-{number}")
    node = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return node.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
