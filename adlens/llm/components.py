"""Connected components of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable (``component``) from each ``node`` of the links (u, v).

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest of them, so the links become stars in a number of rounds that grows
    with the logarithm of the longest path.  Rounds are written to ``folder``.
    Nodes that are their own smallest id are not returned.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    before, turn = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct().write.parquet(
            f"{folder}/stars-{turn}"
        )
        edges = spark.read.parquet(f"{folder}/stars-{turn}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, turn = now, turn + 1
