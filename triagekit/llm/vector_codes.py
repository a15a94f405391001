"""Short codes for vectors: the nearest codebook entry of each part.

Vectors are cut into parts, and every part position has a codebook of up to 64
entries, learned from all vectors. The nearest entry is found by slicing: for
each coordinate, the entries within a radius are a range of that coordinate's
sorted values, held as a 64-bit mask. The masks of all coordinates, intersected,
leave the few entries whose distance has to be computed. A radius that turns out
too small is widened, so the nearest entry is always found.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, read, staged

PARTS = 16
ENTRIES = 64  # one bit each
ROUNDS = 2
SCALE = 256
# Scaled components are kept within this bound, so that squared distances fit into 64 bits.
MOST = 1 << 24


class Codebook:
    """The entries of one part position, indexed by coordinate."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        # Row k of a column masks the entries with the k smallest values there.
        self.below = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.below[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        apart = np.where(apart > 0, apart, np.iinfo(np.int64).max).min(axis=1)
        self.radius = int(np.sqrt(float(np.median(apart)))) + 1 if len(entries) > 1 and apart.min() < np.iinfo(np.int64).max else 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries that lie no further than ``radius`` from each point in every coordinate."""
        mask = np.full(len(points), np.iinfo(np.uint64).max)
        for axis in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, axis], points[:, axis] - radius, "left")
            high = np.searchsorted(self.sorted[:, axis], points[:, axis] + radius, "right")
            mask &= self.below[high, axis] ^ self.below[low, axis]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to each point's nearest entry; the lower index wins a tie."""
        index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        waiting, radius = np.arange(len(points)), np.full(len(points), self.radius, np.int64)
        while len(waiting):
            mask = self.within(points[waiting], radius)
            row, entry = np.nonzero(np.unpackbits(mask.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            found = np.full((len(waiting), ENTRIES), np.iinfo(np.int64).max)
            found[row, entry] = ((points[waiting[row]] - self.entries[entry]) ** 2).sum(axis=1)
            index[waiting] = found.argmin(axis=1)
            distance[waiting] = shortest = found.min(axis=1)
            # An entry outside the slices may be nearer, unless the best one inside is within the radius.
            short = shortest > radius * radius
            reach = np.where((mask == 0)[short], 4.0 * radius[short], np.sqrt(shortest[short].astype(float)) + 1)
            waiting, radius = waiting[short], reach.astype(np.int64)
        return index, distance


def _cut(points: np.ndarray, parts: int) -> np.ndarray:
    """Rows cut into equal parts: (row, part, position), filled up with zeros where the length does not divide."""
    width = max(1, -(-points.shape[1] // parts))
    return np.pad(points, ((0, 0), (0, width * parts - points.shape[1]))).reshape(len(points), parts, width)


def _by_length(column: pa.Array):
    """Yield the positions and the matrix of the vectors of each length in a batch."""
    lengths = column.value_lengths().to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield int(n), at, column.take(pa.array(at)).flatten().to_numpy().astype(np.int64).reshape(len(at), n)


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the components of ``embedding`` times ``scale`` as whole numbers, rounded down, staged.

    Vectors that are null or hold null or non-finite components are left out.
    """
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = F.transform("v", lambda x: F.floor(F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x * scale))).cast("int"))
    return staged(usable.select("vec_id", "label", whole.alias("point")), "vector_codes")


def learn_codebooks(points: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> dict[int, np.ndarray]:
    """Codebooks of ``points(vec_id, point)`` as (part, entry, position), for each length of vector.

    They start as the parts of the vectors with the smallest ids. Each round moves
    every entry to the mean of the parts nearest to it, rounded down; entries that
    are nearest to none stay.
    """
    if entries > ENTRIES:
        raise ValueError(f"a codebook holds at most {ENTRIES} entries")
    books = {}
    for (n,) in points.select(F.size("point")).distinct().collect():
        first = points.where(F.size("point") == n).orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries)
        rows = first.select("point").collect()
        books[n] = _cut(np.array([row.point for row in rows], np.int64).reshape(len(rows), n), parts).swapaxes(0, 1)

    for _ in range(rounds):
        known = {n: [Codebook(part) for part in book] for n, book in books.items()}

        def add_up(batches, known=known, books=books):
            sums = {n: np.zeros(book.shape, np.int64) for n, book in books.items()}
            counts = {n: np.zeros(book.shape[:2], np.int64) for n, book in books.items()}
            for batch in batches:
                for n, _, rows in _by_length(batch.column(0)):
                    for part, (book, near) in enumerate(zip(known[n], _cut(rows, parts).swapaxes(0, 1))):
                        index, _ = book.nearest(near)
                        np.add.at(sums[n][part], index, near)
                        counts[n][part] += np.bincount(index, minlength=counts[n].shape[1])
            for n, total in sums.items():
                part, entry, position = (a.ravel() for a in np.indices(total.shape))
                yield pa.RecordBatch.from_pydict({
                    "n": np.full(total.size, n, np.int64), "part": part, "entry": entry, "position": position,
                    "total": total.ravel(), "rows": np.repeat(counts[n].ravel(), total.shape[2])})

        added = points.select("point").mapInArrow(
            add_up, "n long, part long, entry long, position long, total long, rows long"
        ).groupBy("n", "part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
        books = {n: book.copy() for n, book in books.items()}
        for row in added.where("rows > 0").collect():  # as many numbers as the codebooks hold
            books[row.n][row.part, row.entry, row.position] = row.total // row["rows"]
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> DataFrame:
    """Replace each vector of ``vectors(vec_id, embedding, label)`` by the numbers of its nearest codebook entries.

    Returns ``vec_id``, ``code`` (two hexadecimal digits for each part), ``error``
    (squared distance to the entries, all parts together), ``label_error`` (the
    errors of all vectors with that label, null being one) and
    ``codebooks_sha256``. Vectors that :func:`scaled_vectors` leaves out are not
    returned; rows that repeat an id each get a code. Vectors of different lengths
    have codebooks of their own, and lengths that do not divide into ``parts`` are
    filled up with zeros. An empty table gives an empty result.
    """
    prepare(vectors.sparkSession)
    points = scaled_vectors(vectors, scale)
    books = learn_codebooks(points, parts, entries, rounds)
    known = {n: [Codebook(part) for part in book] for n, book in books.items()}
    digests = {n: hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest() for n, book in books.items()}

    def encode(batches):
        for batch in batches:
            for n, at, rows in _by_length(batch.column("point")):
                found = [book.nearest(near) for book, near in zip(known[n], _cut(rows, parts).swapaxes(0, 1))]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                kept = batch.select(["vec_id", "label"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array([row.tobytes().hex() for row in codes]),
                     pa.array(np.sum([distance for _, distance in found], axis=0)), pa.array([digests[n]] * len(at))],
                    ["vec_id", "label", "code", "error", "codebooks_sha256"])

    types = {f.name: f.dataType.simpleString() for f in points.schema}
    coded = staged(points.mapInArrow(
        encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long, codebooks_sha256 string"), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all vectors."""
    return compress_vectors(read(spark, root, "embeddings"))
