"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b") % 1_000_003).alias("s")).first()
    return row.n, row.s


def components(links: DataFrame, limit: int = 50) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: bigint), where the component is its
    smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then all its smaller ones. The number of steps grows with the
    logarithm of a component's size. A node with very many links only ever contributes sums
    and joins that Spark can split. No links give an empty table.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    links = stored(links.where("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = _signature(links)
    for _ in range(limit):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = _signature(links)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {limit} steps")
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
