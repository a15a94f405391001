"""Mixing the sources of a corpus to target weights.

Every document gets a random key from its id. Within a source, documents in
key order are a random order, and the mix takes them from the start until the
source's budget of words is used up, beginning again when it exceeds one pass.
The running word counts come from sums over ranges of keys, so no source is
ever sorted or summed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.llm.tables import read, staged
from triagekit.session import work_root

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2.0
SEED = 17
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Add each source's ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the total size by weight. No target exceeds ``most_passes``
    times its source's size: the excess goes to the others by weight. With the
    sources ordered by how soon they reach that bound, everything before the
    first source that stays below it is full, and the rest share evenly.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    soonest = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, everything = soonest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (
        share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (
        sizes.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn))
        .withColumn("most", most_passes * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_passes: float = MOST_PASSES, seed: int = SEED, with_rows: bool = False) -> DataFrame:
    """Decide how many words of each document of ``docs(doc_id, source, text)`` the mix takes.

    Returns ``doc_id``, ``size`` (words of the text, 0 for null), ``source_size``,
    ``target``, ``taken`` (words taken, repeats counted) and ``copies`` (whole
    documents: a document cut by the budget counts from half its words on).
    A source's ``taken`` add up to its target, rounded. A null source is a source
    of its own. The choice depends on ids, sizes and ``seed`` alone, so reruns
    agree; repeated rows are documents of their own. ``with_rows`` adds the row of
    ``docs`` that was decided on as ``document``, since ids may be null or repeat.
    """
    work_root(docs.sparkSession)
    row = ["document"] if with_rows else []
    sized = staged(docs.select(
        "doc_id", *(F.struct(*docs.columns).alias(name) for name in row), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    keyed = sized.withColumn("key", F.xxhash64("doc_id", F.lit(seed))).withColumn("range", F.shiftright("key", 52))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most_passes)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranges.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
        .withColumnsRenamed({"source": "name", "range": "part"})
    )
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", *map(F.xxhash64, row)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size")
    last = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return (
        keyed.withColumn("running", F.sum("size").over(within) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
        .withColumn("before", F.col("running") + F.col("offset"))
        .select("doc_id", "size", "source_size", "target", (passes * F.col("size") + last).cast("long").alias("taken"),
                (passes + F.when((F.col("size") > 0) & (2 * last >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"), *row)
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read(spark, root, "documents"))
