"""Near-duplicate documents by fingerprints that differ in a few bits.

A document's fingerprint condenses its word shingles into 64 bits, so similar
documents differ in few of them. Two fingerprints that differ in at most
``2 h`` bits have a value in the middle that is within ``h`` bits of both.
Every fingerprint therefore emits all values within ``h`` bits of itself, and
fingerprints that meet on a value are close. This finds every close pair with
an equality shuffle, without comparing fingerprints with each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.components import connected_components
from triagekit.llm.tables import prepare, read, staged

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set when
    more than half of the shingles' XXH64 values have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 50_000):
        block = hashes[part : part + 50_000].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` (XXH64 of the text) and ``bits``, the fingerprint as a signed long."""
    prepare(docs.sparkSession)

    def run(batches):
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(t, shingle_words) for t in texts], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values)], ["doc_id", "text_hash", "bits"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce(text, F.lit(""))), text).mapInArrow(
        run, "doc_id long, text_hash long, bits long")


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the rows of ``prints(node, bits)``, whose ``bits`` are distinct.

    All fingerprints that meet on a value lie within ``max_bits`` of each
    other, so a chain through them links them as well as all pairs would; the
    distance is still verified. At most ``1 + 64`` fingerprints can meet on a
    value when ``max_bits`` is 2, so no group grows with the corpus.
    ``max_bits`` must be even.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = np.array(flips, np.uint64).view(np.int64).tolist()
    variants = prints.select("node", "bits", F.explode(F.lit(flips)).alias("flip")).select(
        F.col("bits").bitwiseXOR(F.col("flip")).alias("value"), "node", "flip")
    chain = Window.partitionBy("value").orderBy("node")
    return (
        variants.select("node", "flip", F.lag("node").over(chain).alias("other"), F.lag("flip").over(chain).alias("flip2"))
        .where(F.col("other").isNotNull() & (F.bit_count(F.col("flip").bitwiseXOR(F.col("flip2"))) <= max_bits))
        .select(F.col("node").alias("a"), F.col("other").alias("b")).distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Group the documents of ``docs(doc_id, text)`` that chains of close fingerprints connect.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits),
    ``component_id``, the smallest ``doc_id`` of the group, and ``text_hash``
    (XXH64 of the text, empty for null), which tells rows with one id apart. Null, empty and
    blank texts have fingerprint zero and group with each other. Documents with
    equal fingerprints are collapsed before any comparison, so a group of
    copies costs as much as one document. Rows with a null ``doc_id`` are
    grouped under a null id only when no other document shares the fingerprint.
    An empty table gives an empty result.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    groups = connected_components(close_fingerprints(distinct.where("node IS NOT NULL"), max_bits))
    named = distinct.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read(spark, root, "documents"))
