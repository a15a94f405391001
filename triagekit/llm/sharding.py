"""Dealing documents into shards of nearly equal size by a histogram sort.

Documents are ordered by a hash of their text, then of their id. Boundaries
between shards are found by counting: each pass sums the exact bytes between
candidate boundaries and looks closer only where a shard has to end, until
every boundary is within tolerance. Only then do the documents move, once.

Equal texts lie side by side in this order, so copies share a shard unless they
take more room than the tolerance allows; then they are divided by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.tables import read, staged
from triagekit.session import work_root

SHARDS = 40
# How far a boundary may lie from its exact place, as a share of a shard's bytes.
TOLERANCE = 0.001
ROW_BYTES = 16
# Shards are numbered in parts of about this size, so that no task holds a whole shard.
PART_BYTES = 256 << 20
# Hexadecimal digits that one pass adds to the candidate boundaries: 65,536 for each open place.
_DIGITS = 4
_KEY_DIGITS = 32
_AFTER_ALL = "~"  # sorts after every digit


def _hex(value) -> F.Column:
    return F.lpad(F.hex(F.xxhash64(value)), 16, "0")


def byte_boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards - 1`` keys that cut ``keys(key, size)`` into ranges of equal ``size``.

    A boundary is a key or a prefix of keys; keys not below it belong to later
    shards. It lies within ``tolerance`` of its exact place, or as near as the
    sizes of single rows allow.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    found: dict[int, str] = {}
    below = {"": 0}  # bytes before each range of keys that still holds an open boundary
    digits = 0
    while total and len(found) < shards - 1:
        place = F.substring("key", 1, digits)
        inside = keys.where(place.isin(list(below))) if digits else keys
        digits += _DIGITS
        cells = inside.groupBy(F.substring("key", 1, digits).alias("cell")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        outer = F.substring("cell", 1, digits - _DIGITS)
        before = F.create_map(*(F.lit(x) for pair in below.items() for x in pair))[outer]
        end = before + F.sum("bytes").over(Window.partitionBy(outer).orderBy("cell"))
        reached = cells.withColumn("end", end).withColumn("start", F.col("end") - F.col("bytes")).withColumns({
            "first": F.floor(F.col("start") * F.lit(shards) / F.lit(total)) + 1,
            "last": F.least(F.floor(F.col("end") * F.lit(shards) / F.lit(total)), F.lit(shards - 1))})
        below = {}
        for row in reached.where("first <= last").collect():  # no more rows than shards
            for shard in range(row["first"], row["last"] + 1):
                if shard in found:
                    continue
                low, high = total * shard / shards - row.start, row.end - total * shard / shards
                if min(low, high) <= tolerance * total / shards or row.rows == 1 or digits == _KEY_DIGITS:
                    found[shard] = row.cell if low <= high else row.cell + _AFTER_ALL
                else:
                    below[row.cell] = row.start
    return sorted(found.values())


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
                    part_bytes: int = PART_BYTES) -> DataFrame:
    """Place each row of ``docs(doc_id, text, ...)`` in one of ``shards`` shards of nearly equal bytes.

    Returns ``document`` (the whole row), ``size`` (UTF-8 bytes of the text, none
    for null, plus 16), ``shard`` and ``slot``, which numbers the rows of a shard
    from 0. Both depend on ids and texts alone, so reruns agree. Rows that repeat
    an id together with its text share a shard. An empty table has no shards.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.concat(_hex(text), _hex("doc_id")).alias("key"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"))
    keys = staged(placed.select("key", "size"), "sharding")
    boundaries = byte_boundaries(keys, shards, tolerance)
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * part_bytes)))
    shard = F.size(F.filter(F.lit(boundaries).cast("array<string>"), lambda b: b <= F.col("key"))) if boundaries else F.lit(0)
    place = {"shard": shard.cast("int"), "part": F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")}
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.withColumns(place).groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("key")
    return (
        placed.withColumns(place).withColumn("row", F.row_number().over(within)).join(offsets, ["shard", "part"])
        .select("document", "size", "shard", (F.col("offset") + F.col("row") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with a checksum of the text that arrived there."""
    return shard_documents(read(spark, root, "documents")).select(
        "document.doc_id", "size", F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
