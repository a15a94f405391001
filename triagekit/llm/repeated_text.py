"""Removal of long passages that occur more than once in a corpus, exact to the byte.

A passage is a string of 200 bytes. Sorting all suffixes of a corpus would find
repeats next to each other, but needs the corpus in one place. Here every passage
is filed under an anchor: the 64-byte string in it with the smallest hash. Equal
passages have equal anchors, and neighbouring passages mostly share one, so runs
of them are filed as one stretch of text. Stretches that occur as a whole more
than once are repeated throughout. Where stretches share an anchor but differ,
near the edges of copied text, all of them are suffix-sorted, and neighbours in
that order decide passage by passage. Stretches of an anchor that very many
share, as at the ends of a popular passage, are first filed again under longer
anchors, which deals them out over more sorts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triagekit.llm.suffixes import suffix_array
from triagekit.llm.tables import prepare, read, staged

PASSAGE_BYTES = 200
# Lengths of the anchors in each filing; the last makes every passage its own anchor.
ANCHOR_BYTES = (64, 184, PASSAGE_BYTES)
# Text that is hashed at once; longer texts are cut with an overlap.
CHUNK_BYTES = 1 << 20
# Text whose anchors one task sorts at a time, and that of one sort: short sorts stay in the processor's cache.
SHARD_BYTES = 200_000
SORTED_BYTES = 10_000
# Differing stretches of one anchor that are sorted together; those of more common anchors are filed again.
CROWD = 200
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 22) - 1)  # more than two chunks


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def passage_hashes(data: np.ndarray, anchor_bytes: int = ANCHOR_BYTES[0]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each passage of ``data`` (bytes), its anchor's position and hash, and a hash of the passage."""
    level, size, levels = _mixed(data.astype(np.uint64) + np.uint64(1)), 1, {}
    while size < 128:
        level = level[:-size] * _power(size) + level[size:]
        size *= 2
        levels[size] = level if size >= 8 else None

    def strings(length: int) -> np.ndarray:
        """Hash of every string of ``length`` bytes, joined from strings whose lengths are powers of two."""
        found, at = None, 0
        for part in (128, 64, 32, 16, 8):
            if length & part:
                piece = levels[part][at : at + len(data) - length + 1]
                found = piece if found is None else found * _power(part) + piece
                at += part
        return _mixed(found)

    n, window = len(data) - PASSAGE_BYTES + 1, PASSAGE_BYTES - anchor_bytes + 1
    anchors = strings(anchor_bytes)
    # The position in the low bits lets the leftmost of equal anchors win.
    lowest, reach = anchors & ~_PLACE | np.arange(len(anchors), dtype=np.uint64), 1
    while 2 * reach <= window:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    at = (np.minimum(lowest[:n], lowest[window - reach : window - reach + n]) & _PLACE).view(np.int64)
    return at, anchors[at], strings(PASSAGE_BYTES)


def stretches(data: np.ndarray, ends: np.ndarray, anchor_bytes: int = ANCHOR_BYTES[0]) -> tuple[np.ndarray, ...]:
    """Cut the passages of joined texts, which end at ``ends``, into stretches with one anchor.

    Returns each stretch's anchor hash, text hash, first passage and number of passages.
    """
    if len(data) < PASSAGE_BYTES:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    at, anchor, passage = passage_hashes(data, anchor_bytes)
    n, window = len(anchor), PASSAGE_BYTES - anchor_bytes + 1
    crossing = np.zeros(n + 1, np.int64)  # passages that begin in one text and end in the next
    np.add.at(crossing, np.clip(ends - PASSAGE_BYTES + 1, 0, n), 1)
    np.add.at(crossing, np.minimum(ends, n), -1)
    inside = np.cumsum(crossing)[:n] == 0
    run = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
    length = np.diff(np.r_[run, n])[inside[run]]
    run = run[inside[run]]
    parts = -(-length // window)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(run, parts) + part * window
    count = np.minimum(window, np.repeat(run + length, parts) - first)
    # The first and the last passage cover the stretch, so their hashes and its length stand for its text.
    text = _mixed(passage[first] * _BASE + passage[first + count - 1] + count.astype(np.uint64))
    # In periodic text a stretch can repeat itself. What repeats is filed twice under a name of its own.
    own = at[first] != at[first + count - 1]
    inner = [(f + a, b - a) for f, c in zip(first[own].tolist(), count[own].tolist())
             for a, b in zip(*_runs(_recurring(passage[f : f + c])))]
    more, lengths = np.array([f for f, _ in inner for _ in "ab"], np.int64), np.array([n for _, n in inner for _ in "ab"], np.int64)
    return (np.r_[anchor[first], ~passage[more]], np.r_[text, passage[more] + lengths.astype(np.uint64)],
            np.r_[first, more], np.r_[count, lengths])


def _recurring(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    found = np.zeros(len(values), bool)
    found[order] = np.r_[same, False] | np.r_[False, same]
    return found


def _chunks(ids: list, texts: list[bytes]):
    """Lists of (id, offset, part of the text) that hold about a chunk of text."""
    held, size = [], 0
    for doc_id, text in zip(ids, texts):
        for at in range(0, max(1, len(text) - PASSAGE_BYTES + 1), CHUNK_BYTES):
            part = text[at : at + CHUNK_BYTES + PASSAGE_BYTES - 1]
            held.append((doc_id, at, part))
            size += len(part)
            if size >= CHUNK_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def _file_stretches(anchor_bytes: int):
    """Rows of anchor, text hash, text, first passage and number of passages, from rows of text, offset and bytes."""

    def run(batches):
        for batch in batches:
            rows = list(zip(*(batch.column(c).to_pylist() for c in (0, 1))))
            for held in _chunks(rows, batch.column(2).to_pylist()):
                data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
                ends = np.cumsum([len(part) for _, _, part in held])
                anchor, text, first, count = stretches(data, ends, anchor_bytes)
                which = np.searchsorted(ends, first, side="right")
                start = first - np.r_[0, ends[:-1]][which] + np.array([offset + at for (_, offset), at, _ in held])[which]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(text.view(np.int64)),
                     pa.array(np.array([row for (row, _), _, _ in held], np.int64)[which]), pa.array(start, pa.int64()),
                     pa.array(count, pa.int32())], ["anchor", "digest", "row", "start", "passages"])

    return run


def repeated_in(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, whether each of its passages also starts elsewhere in the pieces."""
    text, starts = [], []
    for piece in pieces:
        starts.append(len(text))
        text += [b + 1 for b in piece]
        text.append(0)
    joined = b"\0".join(pieces)
    order = suffix_array(text)
    left = np.repeat(np.cumsum([len(p) + 1 for p in pieces]) - 1, [len(p) + 1 for p in pieces]) - np.arange(len(text))
    found = np.zeros(len(text), bool)
    order = np.array(order)
    whole = left[order] >= PASSAGE_BYTES
    for a, b in zip(order[:-1][whole[:-1] & whole[1:]].tolist(), order[1:][whole[:-1] & whole[1:]].tolist()):
        if joined[a : a + PASSAGE_BYTES] == joined[b : b + PASSAGE_BYTES]:
            found[a] = found[b] = True
    return [found[s : s + len(p) - PASSAGE_BYTES + 1] for s, p in zip(starts, pieces)]


def _runs(flags: np.ndarray) -> tuple[list[int], list[int]]:
    edge = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return edge[::2].tolist(), edge[1::2].tolist()


def _sort_shard(table: pa.Table) -> pa.Table:
    """Spans of the repeated passages among the pieces of a shard, with all pieces of an anchor in one sort."""
    rows, out = table.sort_by("anchor").select(["anchor", "row", "start", "piece"]).to_pylist(), []
    begin = size = 0
    for end, row in enumerate(rows, 1):
        size += len(row["piece"])
        if end == len(rows) or (size >= SORTED_BYTES and rows[end]["anchor"] != row["anchor"]):
            held, begin, size = rows[begin:end], end, 0
            for piece, found in zip(held, repeated_in([r["piece"] for r in held])):
                out += [(piece["row"], piece["start"] + a, piece["start"] + b - 1 + PASSAGE_BYTES) for a, b in zip(*_runs(found))]
    columns = zip(*out) if out else ([], [], [])
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "first", "last"])


def _pieces(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of the stretches ``wanted(row, from, passages, ...)`` as ``piece``, staged; ``from`` becomes ``start``."""
    piece = F.expr(f"substring(data, int(from - start) + 1, passages + {PASSAGE_BYTES - 1})")
    inside = f"from >= start AND from - start + passages + {PASSAGE_BYTES - 1} <= octet_length(data)"
    kept = [c for c in wanted.columns if c not in ("row", "from", "passages")]
    return staged(texts.join(wanted, "row").where(inside).select("row", F.col("from").alias("start"), *kept, piece.alias("piece")), "pieces")


def _sorted_spans(pieces: DataFrame) -> DataFrame:
    """Spans of the passages that suffix sorting finds twice among the pieces of an anchor."""
    size = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(-(-size // SHARD_BYTES) or 1))
    return pieces.groupBy(shard.alias("shard")).applyInArrow(_sort_shard, "row long, first long, last long")


def repeated_spans(texts: DataFrame, filing: int = 0) -> DataFrame:
    """Where ``texts(row, start, data)`` hold passages that occur more than once, anywhere.

    ``row`` is a long that only equal texts may share, and ``start`` the place of
    ``data`` in that text. Returns ``row``, ``first`` and ``last``, byte positions
    from and up to; spans of a text may overlap.
    """
    filed = staged(texts.select("row", "start", "data").mapInArrow(
        _file_stretches(ANCHOR_BYTES[filing]), "anchor long, digest long, row long, start long, passages int"), "filed")
    # Written first, so that the join below may deal a common anchor out over several tasks.
    anchors = staged(filed.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("differ")).where("n > 1").drop("n"), "anchors")
    shared = staged(filed.join(anchors, "anchor"), "shared")
    span = ["row", F.col("start").alias("first"), (F.col("start") + F.col("passages") + PASSAGE_BYTES - 1).alias("last")]
    if ANCHOR_BYTES[filing] == PASSAGE_BYTES:
        # Every passage is an anchor of its own: the sort compares two of each, and what it finds holds for all.
        place = F.struct("row", "start", "passages")
        two = shared.groupBy("anchor", "digest").agg(F.min(place).alias("a"), F.max(place).alias("b")).select(
            "anchor", "digest", F.explode(F.array("a", "b")).alias("at"))
        pieces = _pieces(texts, two.select("anchor", "digest", "at.row", F.col("at.start").alias("from"), "at.passages"))
        found = pieces.join(_sorted_spans(pieces), "row").where("first <= start AND start < last").select("anchor", "digest").distinct()
        return shared.join(staged(found, "found"), ["anchor", "digest"]).select(*span)
    distinct = staged(shared.where("differ").groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "passages")).alias("at")), "differing")
    copied = shared.where("differ").join(distinct.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
    pieces = _pieces(texts, distinct.join(distinct.groupBy("anchor").agg(F.count("*").alias("stretches")), "anchor").select(
        "anchor", "stretches", "at.row", F.col("at.start").alias("from"), "at.passages"))
    few, crowded = pieces.where(F.col("stretches") <= CROWD), pieces.where(F.col("stretches") > CROWD)
    found = shared.where("NOT differ").select(*span).union(copied.select(*span)).union(_sorted_spans(few))
    if crowded.isEmpty():
        return found
    return found.union(repeated_spans(crowded.select("row", "start", F.col("piece").alias("data")), filing + 1))


def _strip(with_text: bool):
    """Apply the spans, the last but one column, to the text before it; earlier columns pass through."""

    def run(batches):
        for batch in batches:
            sizes, removed, spans, digests, texts = [], [], [], [], []
            for data, found in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                kept, at, gone, count = [], 0, 0, 0
                for span in found or ():
                    if span["first"] > at or not count:
                        kept.append(data[at : span["first"]])
                        count += 1
                        at = span["first"]
                    if span["last"] > at:
                        gone += span["last"] - at
                        at = span["last"]
                kept.append(data[at:])
                sizes.append(len(data))
                removed.append(gone)
                spans.append(count)
                digests.append(hashlib.sha256(b"".join(kept)).hexdigest())
                texts.append("".join(part.decode("utf-8", "ignore") for part in kept) if with_text else None)
            added = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                     pa.array(digests, pa.string()), pa.array(texts, pa.string())]
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *added], [*batch.schema.names[:-2], *names])

    return run


def remove_repeats(docs: DataFrame, with_rows: bool = False, with_text: bool = True) -> DataFrame:
    """Remove every byte of ``docs(doc_id, text)`` that a repeated passage covers.

    All copies of a passage go, within one text or across texts; passages never
    span two texts. Returns ``doc_id``, with ``with_rows`` the whole row as
    ``document``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` (of the
    other bytes, joined) and ``kept_text``, in which characters cut by a removal
    are dropped; it is null unless ``with_text``. Null texts are empty. Repeated
    rows are texts of their own, so nothing of them is left from 200 bytes on.
    """
    prepare(docs.sparkSession)
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    texts = docs.select(F.xxhash64("doc_id", data).alias("row"), F.lit(0).cast("long").alias("start"), data.alias("data"))
    spans = repeated_spans(texts).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
    whole = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if with_rows else []
    rows = docs.select("doc_id", *whole, F.xxhash64("doc_id", data).alias("row"), data.alias("data"))
    kept = rows.drop("row", "data")
    added = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return rows.join(spans, "row", "left").select(*kept.columns, "data", "spans").mapInArrow(
        _strip(with_text), StructType([*kept.schema, *added]))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages from all documents takes away."""
    return remove_repeats(read(spark, root, "documents"), with_text=False).drop("kept_text")
