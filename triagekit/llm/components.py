"""Connected components of a graph whose edges do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it can reach.

    Alternates two rewirings until nothing changes: every node first hands its
    larger neighbours to its smallest neighbour, then its smaller neighbours.
    Paths shorten geometrically, each round is two aggregations with map-side
    minima and two joins that adaptive execution may split, and edges are
    checkpointed before the first and after each round. Nodes without an edge to another node are
    not returned. Returns ``node`` and ``component``.
    """
    work_root(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).checkpoint()
    before = None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(lowest).distinct()
