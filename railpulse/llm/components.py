"""Connected components of a large graph by alternating star rewiring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tables import settle


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the node's least neighbour, or itself if smaller."""
    least = edges.groupBy("node").agg(F.min("other").alias("low"))
    least = least.select("node", F.least("node", "low").alias("low"))
    return edges.join(least, "node")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows ``node, root`` for every node of ``edges``; root is the least node reachable.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows.  Rounds grow
    with the logarithm of the longest chain, and no round gathers a component
    in one place.  Self-links and repeated edges are allowed.
    """
    links = edges.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    links, seen = settle(links), None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        small = _with_least(large.distinct())
        links = settle(
            small.select(F.explode(F.array(
                F.struct("node", F.col("low").alias("other")),
                F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e"))
            .select("e.*").filter("node != other").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = links.select("node", F.col("other").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
