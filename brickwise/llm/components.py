"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwise.session import materialize


def _towards_least(edges: DataFrame, downhill: bool) -> DataFrame:
    """Hang neighbours onto the least neighbour of their common node.

    downhill: only the smaller neighbours of each node move (and the node
    itself); otherwise only the larger ones. Alternating both keeps the
    components and flattens each into a star around its least node.
    """
    if downhill:
        around = edges
    else:
        around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = around.groupBy("high").agg(F.min("low").alias("least"))
    moved = around.join(least, "high")
    if downhill:
        hung = moved.select(F.col("low").alias("high"), F.col("least").alias("low"))
        hung = hung.unionByName(least.select("high", F.col("least").alias("low")))
    else:
        hung = moved.where("low > high").select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
    return hung.where("high > low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with an edge; component is the least node reachable.

    ``edges`` has the columns a and b of one orderable type. Self-edges, repeats
    and null ends are ignored. Each round cuts its lineage with a reliable
    checkpoint, and the rounds end when the edge table no longer changes.
    """
    stars = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        stars = materialize(_towards_least(_towards_least(stars, downhill=False), downhill=True))
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
