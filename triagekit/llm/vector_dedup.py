"""Near-duplicate vectors through a forest of random projection trees.

Each tree splits the vectors again and again by a random direction. Vectors
near a split go to both sides, so close vectors rarely part, and several trees
make up for those that do. Vectors are compared only within leaves. Leaves
yield just enough links to connect what belongs together; the links of each
vector are then counted within its group, so no list of pairs is ever made.
Equal vectors go through all of this as one, which counts for as many as it is.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.components import connected_components
from triagekit.llm.tables import read, staged
from triagekit.llm.vectors import matrix, packed_vectors, sample, unit

SIMILARITY = 0.9
TREES = 4
LEAF_ROWS = 1024
# Vectors that place the splits; all vectors go through the trees.
SAMPLE_ROWS = 50_000
# Overlap of a split, as a share of how far apart it may show two vectors of the least similarity.
OVERLAP = 0.5
# Most rows of a block; larger leaves and groups are compared block by block.
BLOCK_ROWS = 1024


class Tree:
    """Random splits at the median of a sample, with overlap; ``leaves`` counts the ends of the tree."""

    def __init__(self, rows: np.ndarray, leaf_rows: float, margin: float, seed: int):
        self.random, self.margin, self.leaves = np.random.default_rng(seed), margin, 0
        self.root = self._split(rows, leaf_rows)

    def _split(self, rows: np.ndarray, leaf_rows: float):
        if len(rows) > leaf_rows:
            direction = self.random.standard_normal(rows.shape[1])
            direction /= np.sqrt(direction @ direction)
            shown = rows @ direction
            at = float(np.median(shown))
            low, high = rows[shown <= at + self.margin], rows[shown >= at - self.margin]
            if max(len(low), len(high)) < 0.9 * len(rows):  # otherwise most rows are too close to part
                return direction, at, self._split(low, leaf_rows), self._split(high, leaf_rows)
        self.leaves += 1
        return self.leaves - 1

    def route(self, rows: np.ndarray):
        """Yield each leaf with the positions of the rows that reach it."""
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if isinstance(node, int):
                yield node, at
            elif len(at):
                direction, value, low, high = node
                shown = rows[at] @ direction
                waiting += [(low, at[shown <= value + self.margin]), (high, at[shown >= value - self.margin])]


def linking_edges(ids: np.ndarray, rows: np.ndarray, similarity: float = SIMILARITY) -> tuple[np.ndarray, np.ndarray]:
    """Connect rows as their similar pairs do, with at most one edge per row: to the smallest id it reaches."""
    close = rows @ rows.T >= similarity
    some = np.flatnonzero(close.sum(axis=1) > 1)
    ids, close = ids[some], close[np.ix_(some, some)]
    label, before = ids, None
    while before is None or (label != before).any():
        before = label
        label = np.where(close, label, np.iinfo(np.int64).max).min(axis=1) if len(ids) else ids
    return ids[label != ids], label[label != ids]


def _paired(rows: DataFrame, blocks: Column) -> DataFrame:
    """Deal rows into ``blocks`` and send each to every pair of blocks, ``one`` and ``two``, that its own is in."""
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))
    return rows.withColumn("own", F.pmod(F.xxhash64("vec_id"), blocks)).withColumn("other", other).withColumns(
        {"one": F.least("own", "other"), "two": F.greatest("own", "other")})


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, trees: int = TREES,
                           leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Link the rows of ``vectors(vec_id, embedding)`` whose cosine is at least ``similarity``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``,
    whether that is the row's own id. Vectors that :func:`packed_vectors` leaves
    out have no links, and vectors of different lengths never link. Rows that
    repeat an id share one result. More ``trees`` find more of the links, larger
    leaves too; both cost comparisons.
    """
    linked = reduce(DataFrame.union, [_links(packed, similarity, trees, leaf_rows) for packed in packed_vectors(vectors)])
    return (
        vectors.select(F.col("vec_id").cast("long")).join(linked, "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links(every: DataFrame, similarity: float, tree_count: int, largest_leaf: int) -> DataFrame:
    """``vec_id``, ``component`` and ``links`` of packed vectors of one length."""
    every = every.withColumn("same", F.md5("vector"))
    copies = staged(every.groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "copies")
    packed = staged(every.join(copies, "same").where("vec_id = first").select("vec_id", "vector", "copies"), "distinct")
    total, fitted = packed.count(), sample(packed, SAMPLE_ROWS)
    margin = OVERLAP * np.sqrt(2 * (1 - similarity) / fitted.shape[1])
    leaf_rows = max(8, largest_leaf * len(fitted) / max(1, total))
    trees = [Tree(fitted, leaf_rows, margin, seed) for seed in range(tree_count)]

    def route(batches):
        for batch in batches:
            rows = unit(matrix(batch.column(1)))
            for number, tree in enumerate(trees):
                for leaf, at in tree.route(rows):
                    if len(at):
                        named = pa.array(np.full(len(at), number << 32 | leaf))
                        yield pa.RecordBatch.from_arrays([named, *(c.take(pa.array(at)) for c in batch.columns)],
                                                         ["leaf", "vec_id", "vector"])

    def connect(_: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        a, b = linking_edges(table["vec_id"].to_numpy(), unit(matrix(table["vector"])), similarity)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, own, rows = table["vec_id"].to_numpy(), table["own"].to_numpy(), unit(matrix(table["vector"]))
        close = rows @ rows.T >= similarity
        np.fill_diagonal(close, False)
        if key[1].as_py() != key[2].as_py():  # pairs within a block are counted when it meets itself
            close &= own[:, None] != own
        return pa.table({"vec_id": ids, "links": pa.array(close @ table["copies"].to_numpy(), pa.int64())})

    routed = packed.select("vec_id", "vector").mapInArrow(route, "leaf long, vec_id long, vector binary")
    sizes = {row.leaf: row["count"] for row in routed.groupBy("leaf").count().collect()}  # as many as the trees have leaves
    large = F.create_map(*(F.lit(x) for leaf, n in sizes.items() if n > 2 * BLOCK_ROWS for x in (leaf, -(-n // BLOCK_ROWS))))
    blocks = F.coalesce(F.try_element_at(large, "leaf"), F.lit(1)) if any(n > 2 * BLOCK_ROWS for n in sizes.values()) else F.lit(1)
    edges = _paired(routed, blocks).groupBy("leaf", "one", "two").applyInArrow(connect, "a long, b long")
    groups = connected_components(edges.distinct()).withColumnRenamed("node", "vec_id")
    members = groups.union(groups.select("component", "component").distinct())
    grouped = members.join(members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")), "component")
    counts = _paired(packed.join(grouped, "vec_id"), F.col("blocks")).groupBy("component", "one", "two").applyInArrow(
        count, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = copies.withColumnRenamed("first", "vec_id").join(members, "vec_id", "left").join(counts, "vec_id", "left").select(
        "same", F.coalesce("component", "vec_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return every.select("vec_id", "same").join(classes, "same").select("vec_id", "component", "links")


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all vectors."""
    return near_duplicate_vectors(read(spark, root, "embeddings"))
