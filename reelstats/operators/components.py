"""Connected components of an undirected graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.sinks import stored


def _least_neighbours(links: DataFrame, job: str) -> DataFrame:
    """Every node with the least of its neighbours and itself, stored, as Spark splits no skewed join with an aggregate."""
    return stored(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), job)


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), named by the least node reachable.

    Large and small stars by turns: every node links its larger neighbours to
    the least one, then its smaller neighbours, until all links point straight
    at the component's least node.  The number of rounds grows with the
    logarithm of the longest chain.  A node with very many links is only ever
    aggregated (with partial sums) and joined (which Spark splits when skewed),
    never gathered.  Every second step is written to the shared folder.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbours(both, job), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least_neighbours(large, job), "a")
        links = small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = stored(links.select("l.*").where("a != b").distinct(), job)
        # Links are a set; when its size and a sum over its hashes stay, so do the links.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
