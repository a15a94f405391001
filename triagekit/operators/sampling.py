"""Exact, seeded, partitioning-independent samples.

Every draw orders tickets by an MD5 digest of ``seed:ticket_id`` (ties by
ticket id), so a sample depends only on the seed and the ids, never on
partitioning, and is reproducible in any engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.session import work_root

DEFAULT_SEED = 42
DEFAULT_TARGET = 3000
DRAW_BUCKETS = 32


def draw_key(seed: int | str, salt: str = "", id_col: str = "ticket_id") -> Column:
    """MD5 hex digest of ``seed:[salt:]id``; the draw order."""
    prefix = f"{seed}:{salt + ':' if salt else ''}"
    return F.md5(F.concat(F.lit(prefix), F.col(id_col).cast("string")))


def class_counts(eligible: DataFrame, label: str = "category_2") -> DataFrame:
    """Rows per class."""
    return eligible.groupBy(label).agg(F.count(F.lit(1)).alias("tickets"))


def quota_for(eligible: DataFrame, target: int = DEFAULT_TARGET, label: str = "category_2") -> tuple[int, int, int | None]:
    """``(classes, rows, quota)`` with ``quota = target // classes``; 0 when
    there are more classes than the target, None when there are none."""
    row = eligible.agg(F.count_distinct(label).alias("c"), F.count(F.lit(1)).alias("n")).first()
    classes, rows = int(row.c), int(row.n)
    return classes, rows, (target // classes if classes else None)


def stratified_sample(eligible: DataFrame, quota: int, seed: int = DEFAULT_SEED,
                      label: str = "category_2", out: str = "rank_in_class") -> DataFrame:
    """The first ``min(size, quota)`` rows of each class in draw order.

    Each class is first cut to the first ``quota`` rows of each of its id
    buckets, side by side, so the task that ranks a class gets at most
    ``DRAW_BUCKETS * quota`` rows however large the class is. Rows without a
    class are a class of their own.
    """
    order = [draw_key(seed), F.col("ticket_id")]
    bucketed = eligible.withColumn("_bucket", F.pmod(F.hash("ticket_id"), F.lit(DRAW_BUCKETS)))
    in_bucket = Window.partitionBy(label, "_bucket").orderBy(*order)
    first = bucketed.withColumn(out, F.row_number().over(in_bucket)).where(F.col(out) <= quota).drop("_bucket", out)
    in_class = Window.partitionBy(label).orderBy(*order)
    return first.withColumn(out, F.row_number().over(in_class)).where(F.col(out) <= quota)


def exclude_sampled(eligible: DataFrame, sample: DataFrame) -> DataFrame:
    """Eligible tickets the sample has not drawn, matched by id. The sample is
    bounded by its target size and is broadcast."""
    return eligible.join(F.broadcast(sample.select("ticket_id")), "ticket_id", "left_anti")


def top_n(df: DataFrame, n: int, key: Column, out: str) -> DataFrame:
    """The ``n`` rows first in ``key`` order (ties by ticket id), numbered 1..n.

    Planned as a take-ordered: each task keeps its own first ``n`` rows.
    """
    if n <= 0:
        return df.limit(0).withColumn(out, F.lit(None).cast("int"))
    picked = df.withColumn("_k", key).orderBy("_k", "ticket_id").limit(n)
    return picked.withColumn(out, F.row_number().over(Window.orderBy("_k", "ticket_id")).cast("int")).drop("_k")


def topup_sample(eligible: DataFrame, sample: DataFrame, remaining: int, seed: int = DEFAULT_SEED,
                 out: str = "topup_rank") -> DataFrame:
    """Fill the shortfall with a uniform draw from tickets not yet sampled."""
    return top_n(exclude_sampled(eligible, sample), remaining, draw_key(seed, "topup"), out)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder, for inputs that
    several draws and counts read."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def balanced_sample(eligible: DataFrame, target: int = DEFAULT_TARGET, seed: int = DEFAULT_SEED,
                    label: str = "category_2", checkpoint: bool = True) -> tuple[DataFrame, dict]:
    """Stratified draw plus uniform top-up: ``min(target, rows)`` distinct
    tickets with ``drawn`` set to ``stratified`` or ``topup``.

    Returns the sample and the counts used to draw it. The eligible rows are
    checkpointed once, since the counts and both draws read them.
    """
    if checkpoint:
        eligible = checkpointed(eligible)
    classes, rows, quota = quota_for(eligible, target, label)
    strat = stratified_sample(eligible, quota or 0, seed, label).drop("rank_in_class")
    drawn = strat.count()
    remaining = max(0, min(target, rows) - drawn)
    top = topup_sample(eligible, strat, remaining, seed).drop("topup_rank")
    sample = strat.withColumn("drawn", F.lit("stratified")).unionByName(top.withColumn("drawn", F.lit("topup")))
    return sample, {"classes": classes, "rows": rows, "quota": quota, "stratified": drawn, "topup": remaining}


def shuffled(sample: DataFrame, seed: int = DEFAULT_SEED, out: str = "position") -> DataFrame:
    """A repeatable order for a bounded sample."""
    w = Window.orderBy(draw_key(seed, "shuffle"), F.col("ticket_id"))
    return sample.withColumn(out, F.row_number().over(w).cast("int"))
