"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.config import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node, component``.

    ``links`` has columns ``a`` and ``b``.  Each round hangs a node's larger
    neighbours on its smallest one, then does the same for its smaller
    neighbours; the links left at the end are stars around each component's
    smallest node.  The rounds grow with the logarithm of a component's size.
    Minima are combined before the shuffle and a node with many links is only
    ever one side of a join that Spark can split.  Links to itself or missing
    ends are ignored; no links give no rows.
    """
    stars = checkpointed(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if tuple(size) == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = tuple(size)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hung_on_least(both, F.least(F.min("b"), F.col("a"))).where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _hung_on_least(large, F.min("b")).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        small = small.select("link.a", "link.b").where("a <> b").distinct()
        stars = checkpointed(small)


def _hung_on_least(links: DataFrame, least: Column) -> DataFrame:
    """Every link with the smallest node that its end ``a`` is linked to."""
    hubs = links.groupBy("a").agg(least.alias("least")).select(F.col("a").alias("hub"), "least")
    return links.join(hubs, F.col("a") == F.col("hub")).select("a", "b", "least")
