"""Accuracy and confusion reports over scored run rows.

Every report is derived from one small aggregate: the count of run rows per
``(group..., truth, prediction)``, nulls kept. That aggregate is one scan and
one map-side-combined shuffle of the run table however many reports are made
from it, and its size is bounded by the number of label pairs, not by the
number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import pair_key, percent, percent_text
from triagekit.operators.dims import broadcast_known_small
from triagekit.operators.predictions import match_expr
from triagekit.operators.ranking import rank_rows

MATCH_MODES = ("match", "mismatch")


def pair_totals(scored: DataFrame, by: Sequence[str] = (), truth: str = "gt_category_2",
                prediction: str = "prediction") -> DataFrame:
    """Rows per ``(by..., truth, prediction)``, null sides kept, as ``n``."""
    return scored.groupBy(*by, F.col(truth).alias("truth"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def pair_report(totals: DataFrame, by: Sequence[str] = (), ranked: bool = True) -> DataFrame:
    """Match and mismatch pair reports from :func:`pair_totals`.

    Pairs with a null side are left out. ``percentage`` is the pair's share of
    its own report within the group; ``pair_rank`` orders by occurrence
    descending, then truth and prediction ascending. Report totals come from
    a small aggregate joined back; pairs of labels are few, so a report is
    ranked in one task.
    """
    pairs = totals.where(F.col("truth").isNotNull() & F.col("prediction").isNotNull())
    pairs = pairs.groupBy(*by, "truth", "prediction").agg(F.sum("n").alias("occurrence"))
    pairs = pairs.withColumn(
        "report", F.when(F.col("truth") == F.col("prediction"), "match").otherwise("mismatch")
    )
    # The totals come from the large run table, so their size is checked at
    # run time by adaptive execution, which broadcasts them when small.
    sums = pairs.groupBy(*by, "report").agg(F.sum("occurrence").alias("_report_total"))
    out = pairs.join(sums, [*by, "report"], "inner").withColumn("pair", pair_key("truth", "prediction")).withColumn(
        "percentage", percent("occurrence", "_report_total"))
    cols = [*by, "report", "truth", "prediction", "pair", "occurrence", "percentage"]
    if ranked:
        out = rank_rows(out, [*by, "report"], [F.desc("occurrence"), F.asc("truth"), F.asc("prediction")],
                        out="pair_rank").withColumn("pair_rank", F.col("pair_rank").cast("int"))
        cols.append("pair_rank")
    return out.select(*cols)


def accuracy_report(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Totals, matches, mismatches, null rows and percentages per group."""
    is_match = match_expr("truth", "prediction")
    has_null = F.col("truth").isNull() | F.col("prediction").isNull()
    agg = totals.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_records"),
        F.coalesce(F.sum(F.when(is_match, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("total_matches"),
        F.coalesce(F.sum(F.when(has_null, F.col("n")).otherwise(0)), F.lit(0)).cast("long").alias("null_rows"),
    )
    agg = agg.withColumn("total_mismatches", F.col("total_records") - F.col("total_matches"))
    return agg.select(
        *by,
        "total_records",
        "total_matches",
        "total_mismatches",
        "null_rows",
        percent("total_matches", "total_records").alias("match_percentage"),
        percent("total_mismatches", "total_records").alias("mismatch_percentage"),
        percent_text("total_matches", "total_records").alias("match_text"),
        percent_text("total_mismatches", "total_records").alias("mismatch_text"),
    )


def filter_match_status(scored: DataFrame, mode: str) -> DataFrame:
    """Keep correct rows (``match``) or wrong ones (``mismatch``)."""
    if mode not in MATCH_MODES:
        raise ValueError(f"match status must be one of {MATCH_MODES}, not {mode!r}")
    return scored.where(F.col("match") if mode == "match" else ~F.col("match"))


def top_pairs(totals: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent mismatch pairs with both sides non-null, ranked
    by occurrence descending, then truth and prediction ascending.

    Planned as a take-ordered: every task keeps only its own first ``k``.
    """
    pairs = totals.where(
        F.col("truth").isNotNull() & F.col("prediction").isNotNull() & (F.col("truth") != F.col("prediction"))
    ).groupBy("truth", "prediction").agg(F.sum("n").alias("occurrence"))
    order = [F.desc("occurrence"), F.asc("truth"), F.asc("prediction")]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("pair_rank"), "truth", "prediction",
        pair_key("truth", "prediction").alias("pair"), "occurrence",
    )


def top_confusions(totals: DataFrame, k: int = 50) -> DataFrame:
    """:func:`top_pairs` with each pair's share of all mismatch rows that
    have both sides non-null."""
    both = totals.where(
        F.col("truth").isNotNull() & F.col("prediction").isNotNull() & (F.col("truth") != F.col("prediction")))
    total = both.agg(F.sum("n")).first()[0] or 0
    return top_pairs(totals, k).withColumn("percentage", percent("occurrence", F.lit(int(total))))


def rows_of_pairs(scored: DataFrame, top: DataFrame, truth: str = "gt_category_2",
                  prediction: str = "prediction") -> DataFrame:
    """Run rows whose (truth, prediction) is one of the ``top`` pairs, in one
    pass; ``top`` has at most k rows and is broadcast."""
    keys = top.select(
        F.col("truth").alias("_t"), F.col("prediction").alias("_p"), "pair_rank", "pair"
    )
    return scored.join(
        broadcast_known_small(keys),
        (F.col(truth) == F.col("_t")) & (F.col(prediction) == F.col("_p")),
        "inner",
    ).drop("_t", "_p")


def class_metrics(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per class: true positives, false positives, false negatives, precision,
    recall and F1. Classes are all non-null truth and prediction values."""
    same = F.col("truth") == F.col("prediction")
    contributions = F.array(
        F.when(same, F.struct(F.col("truth").alias("cls"), F.col("n").alias("tp"),
                              F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("fn"))),
        F.when(F.col("prediction").isNotNull() & ~F.coalesce(same, F.lit(False)),
               F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("long").alias("tp"),
                        F.col("n").alias("fp"), F.lit(0).cast("long").alias("fn"))),
        F.when(F.col("truth").isNotNull() & ~F.coalesce(same, F.lit(False)),
               F.struct(F.col("truth").alias("cls"), F.lit(0).cast("long").alias("tp"),
                        F.lit(0).cast("long").alias("fp"), F.col("n").alias("fn"))),
    )
    exploded = totals.select(*by, F.explode(contributions).alias("c")).where(F.col("c").isNotNull())
    agg = exploded.groupBy(*by, F.col("c.cls").alias("class")).agg(
        F.sum("c.tp").cast("long").alias("tp"),
        F.sum("c.fp").cast("long").alias("fp"),
        F.sum("c.fn").cast("long").alias("fn"),
    )
    p = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    r = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    agg = agg.withColumn("precision", p).withColumn("recall", r)
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return agg.withColumn("f1", f1).select(*by, "class", "tp", "fp", "fn", "precision", "recall", "f1")
