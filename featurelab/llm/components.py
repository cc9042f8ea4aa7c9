"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.staging import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node: the larger neighbours, or the others and the node itself."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    near = down.unionByName(down.select(F.col("near").alias("node"), F.col("node").alias("near"))) if large else down
    least = near.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    if large:
        tied = near.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        tied = near.join(least, "node").select(F.col("near").alias("a"), F.col("low").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return tied.where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another one; the component is its smallest node.

    Each step is two joins and is written to the shared folder. Nulls and loops are ignored. The number of
    steps grows with the logarithm of the longest path. A node with very many edges is
    summed before the shuffle, and its rows are split by the adaptive skew join.
    """
    now = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "components")
    before = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = mark
        now = stored(_star(_star(now, True), False), "components")
