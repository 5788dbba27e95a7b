"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the least of them and ``a``.

    The large star moves neighbours above ``a``, the small star those below;
    ``a`` itself moves with the small star.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = both.where("b > a") if large else edges
    moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    moved = moved.where("a > b")
    # The large star moves each edge once, so that repeated ones can wait for the small star.
    return moved if large else moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the least id reachable) for every id in ``edges`` (``a``, ``b``).

    Each round keeps at most as many edges as it got, and their number of rounds
    grows with the logarithm of the longest path, so hubs with many
    neighbours and long chains are both fine.  Nothing is gathered on the driver.
    Ids without an edge to another id are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = cut_lineage(_star(_star(edges, large=True), large=False))
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())
