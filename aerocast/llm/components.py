"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a node's links are dealt over, as one node may have a third of all links.
PARTS = 256


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has an edge.

    ``edges`` has integer columns ``a`` and ``b``. Two steps alternate until nothing
    changes: every node links its larger neighbours to its smallest one, then its
    smaller neighbours. Each keeps components whole and never adds edges, and chains
    shorten by half or so each time. Each round is checkpointed to the shared folder,
    so a lost executor costs no more than one round. Self links and repeated or null
    edges do no harm; no edges give no rows.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both, F.col("n") > F.col("a"))
        after = _to_smallest(larger, F.lit(True)).checkpoint()
        if _summary(after) == _summary(edges):
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                after.select("b", "b").distinct())
        edges = after


def _to_smallest(links: DataFrame, moved) -> DataFrame:
    """Link each chosen neighbour ``b`` of ``a``, and ``a`` itself, to the smallest node around ``a``.

    Only the minima of a node's parts meet in one task, never its links.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    smallest = parts.withColumn("m", F.least("a", F.min("m").over(Window.partitionBy("a"))))
    joined = dealt.withColumnRenamed("b", "n").join(smallest, ["a", "part"])
    moved_links = joined.where(moved & (F.col("n") != F.col("m"))).select(F.col("n").alias("a"), F.col("m").alias("b"))
    own = smallest.where("a <> m").select("a", F.col("m").alias("b"))
    return moved_links.unionByName(own).where("a > b").distinct()


def _summary(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
