"""Embedding vectors as packed bytes, which shuffle and load into matrices cheaply."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, staged


def packed_vectors(vectors: DataFrame) -> list[DataFrame]:
    """The usable vectors of ``vectors(vec_id, embedding)`` as ``vec_id`` and ``vector`` (64-bit floats), staged.

    Null and zero vectors and those with null or non-finite components are left
    out. Vectors of different lengths cannot be compared, so each length has a
    table of its own, the commonest first; there is at least one, maybe empty.
    Of rows that repeat a ``vec_id`` the vector smallest in order counts.
    """
    prepare(vectors.sparkSession)
    values = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usable = staged(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "usable")
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").collect()

    def pack(batches):
        for batch in batches:
            matrix = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            rows = pa.array([row.tobytes() for row in matrix], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["vec_id", "vector"])

    return [staged(usable.where(F.size("embedding") == n).mapInArrow(pack, "vec_id long, vector binary"), "vectors")
            for n in [row.n for row in lengths] or [0]]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """One row per packed vector."""
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps extreme values finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """Up to ``most`` unit vectors, chosen by a hash of their id so that reruns agree."""
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).select("vector").toArrow()
    return unit(matrix(chosen["vector"])) if chosen.num_rows else np.zeros((0, 1))
