"""Nearest neighbours through an inverted multi-index.

Both halves of every vector are quantised with a codebook of their own, and a
vector is filed under its pair of centroids. A query visits pairs in the order
of their summed distance until they hold enough different vectors, and the entries
found are ranked by exact cosine. Entries live in blocks of bounded size, so a pair
that holds a large share of all vectors is spread over many tasks.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.tables import read, staged
from triagekit.llm.vectors import matrix, packed_vectors, sample, unit

NEIGHBOURS = 5
CENTROIDS = 64
# Vectors that the codebooks are fitted on; all vectors are filed.
SAMPLE_ROWS = 20_000
# Different vectors that a query ranks, as a share of all entries, and the least number. Vectors without any clusters, the
# hardest case, need this share for nine of ten true neighbours; clustered ones need far less.
SHARE = 0.45
LEAST_ENTRIES = 1000
BLOCK_ROWS = 4096
QUERY_ROWS = 4096


def fit_codebook(rows: np.ndarray, centroids: int = CENTROIDS, rounds: int = 15, seed: int = 3) -> np.ndarray:
    """k-means centroids of ``rows``, at most one per distinct row."""
    distinct = np.unique(rows, axis=0)
    book = distinct[np.random.default_rng(seed).permutation(len(distinct))[:centroids]]
    for _ in range(rounds):
        nearest = distances(rows, book).argmin(axis=1)
        for k in np.unique(nearest):
            book[k] = rows[nearest == k].mean(axis=0)
    return book


def distances(rows: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid."""
    return (rows * rows).sum(axis=1)[:, None] - 2 * rows @ book.T + (book * book).sum(axis=1)


def visited_cells(first: np.ndarray, second: np.ndarray, entries: np.ndarray, enough: float) -> list[tuple[int, int]]:
    """Pairs of centroids by summed distance until they hold ``enough`` entries.

    ``first`` and ``second`` are a query half's distances to its codebook. The
    heap holds the next pair of each row that was begun, so pairs come in order
    without summing all of them.
    """
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap, found, cells = [(first[by_first[0]] + second[by_second[0]], 0, 0)], 0, []
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        cell = by_first[i], by_second[j]
        if entries[cell]:
            found += entries[cell]
            cells.append(cell)
        if j + 1 < len(by_second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))
    return cells


def _best(query_ids, queries, ids, rows, allowed, neighbours):
    """The best allowed rows of each query; candidates come from one matrix product and are scored again exactly."""
    queries, rows = unit(queries), unit(rows)
    close = np.where(allowed & (query_ids[:, None] != ids), queries @ rows.T, -np.inf)
    kth = -np.partition(-close, min(neighbours, len(ids)) - 1, axis=1)[:, min(neighbours, len(ids)) - 1]
    at, to = np.nonzero((close >= kth[:, None] - 1e-9) & (close > -np.inf))
    score = np.einsum("ij,ij->i", queries[at], rows[to])
    order = np.lexsort((ids[to], -score, at))
    at, to, score = at[order], to[order], score[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    keep = place < neighbours
    return query_ids[at[keep]], ids[to[keep]], score[keep]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       share: float = SHARE) -> DataFrame:
    """The nearest rows of ``vectors(vec_id, embedding)`` to each vector whose id is in ``queries(vec_id)``.

    Nearness is the cosine in double precision; ties go to the smaller id, and a
    vector is no neighbour of its own, nor are vectors of another length. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Vectors that :func:`packed_vectors` leaves out
    neither ask nor answer; with fewer candidates than ``neighbours``, all are returned.
    """
    asking = queries.select(F.col("vec_id").cast("long")).distinct()
    return reduce(DataFrame.union, [_nearest(packed, asking, neighbours, share) for packed in packed_vectors(vectors)])


def _nearest(packed: DataFrame, queries: DataFrame, neighbours: int, share: float) -> DataFrame:
    fitted = sample(packed, SAMPLE_ROWS)
    half = fitted.shape[1] // 2
    books = [fit_codebook(part) for part in (fitted[:, :half], fitted[:, half:])] if len(fitted) else []

    def file(batches):
        for batch in batches:
            rows = unit(matrix(batch.column(1)))
            first, second = (distances(part, book).argmin(axis=1) for part, book in zip((rows[:, :half], rows[:, half:]), books))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first * CENTROIDS + second, pa.int64())],
                                             ["vec_id", "vector", "cell"])

    filed = staged(packed.mapInArrow(file, "vec_id long, vector binary, cell long"), "index")
    entries, different = np.zeros((2, CENTROIDS, CENTROIDS), np.int64)
    vectors_once = filed.groupBy("cell", F.xxhash64("vector")).agg(F.count("*").alias("n"))
    for row in vectors_once.groupBy("cell").agg(F.sum("n").alias("n"), F.count("*").alias("once")).collect():  # at most CENTROIDS squared rows
        entries[divmod(row.cell, CENTROIDS)], different[divmod(row.cell, CENTROIDS)] = row.n, row.once
    # Blocks of about BLOCK_ROWS entries: small cells share one, large cells are cut into several.
    parts = np.maximum(1, -(-entries.ravel() // BLOCK_ROWS))
    filled = np.cumsum(np.where(parts == 1, entries.ravel(), 0)) // BLOCK_ROWS
    first_block = np.where(parts > 1, int(filled.max()) + 1 + np.cumsum(np.where(parts > 1, parts, 0)) - parts, filled)
    enough = max(LEAST_ENTRIES, share * entries.sum())

    asked = filed.join(queries, "vec_id", "left_semi")
    turns = max(1, -(-asked.count() // QUERY_ROWS))
    turn = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(turns))

    def visit(batches):
        for batch in batches:
            rows, out = unit(matrix(batch.column(1))), []
            near = [distances(part, book) for part, book in zip((rows[:, :half], rows[:, half:]), books)]
            for i, (vec_id, vector, turn_no) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 3)))):
                cells = np.array([a * CENTROIDS + b for a, b in visited_cells(near[0][i], near[1][i], different, enough)])
                seen = np.zeros(CENTROIDS**2, bool)
                seen[cells] = True
                blocks = {int(first_block[c]) + p for c in cells for p in range(parts[c])}
                out += [(block, turn_no, vec_id, vector, np.packbits(seen).tobytes()) for block in sorted(blocks)]
            for at in range(0, len(out), 5000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out[at : at + 5000]), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["block", "turn", "vec_id", "vector", "seen"])

    def rank(asking: pa.Table, held: pa.Table) -> pa.Table:
        found = ([], [], [])
        if asking.num_rows and held.num_rows:
            cells = held["cell"].to_numpy()
            ids, rows = held["vec_id"].to_numpy(), matrix(held["vector"])
            for at in range(0, asking.num_rows, 512):
                part = asking.slice(at, 512)
                seen = np.unpackbits(np.frombuffer(b"".join(part["seen"].to_pylist()), np.uint8).reshape(part.num_rows, -1), axis=1)
                best = _best(part["vec_id"].to_numpy(), matrix(part["vector"]), ids, rows, seen[:, cells].astype(bool), neighbours)
                for column, values in zip(found, best):
                    column.append(values)
        columns = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))]
        return pa.Table.from_arrays(columns, ["query_id", "vec_id", "score"])

    cell = F.col("cell").cast("int") + 1
    split = F.element_at(F.lit(parts.tolist()), cell)
    held = filed.select(
        (F.element_at(F.lit(first_block.tolist()), cell) + F.pmod(F.xxhash64("vec_id"), split)).alias("block"),
        F.explode(F.lit(list(range(turns))).cast("array<long>")).alias("turn"), "vec_id", "vector", "cell")
    visits = asked.select("vec_id", "vector", "cell", turn.alias("turn")).mapInArrow(
        visit, "block long, turn long, vec_id long, vector binary, seen binary")
    found = visits.groupBy("block", "turn").cogroup(held.groupBy("block", "turn")).applyInArrow(
        rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def every_fiftieth_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every vector whose id is divisible by 50, among all vectors."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
