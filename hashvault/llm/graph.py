"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashvault.llm.rows import saved


def components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """One row (node, component) per node that has an edge; component is the smallest
    node it can reach.

    Edges are rewired towards each neighbourhood's smallest node until only stars are
    left, which takes about the logarithm of the longest path in rounds. Each round is
    two joins against one aggregated row per node, so a node with very many edges
    never meets in one task. Edges with a null end are ignored.
    """
    links = saved(
        edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = None
    while True:
        # Larger neighbours of a node move to the smallest node around it.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("low"))
        stars = moved.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(stars.union(least.select("a", F.col("low").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
