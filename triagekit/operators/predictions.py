"""The reporting prediction of a run row and its match with the truth.

A run row holds the raw model replies: ``level_2``, or ``level_1`` when no
child reply was made. The reply is translated through the crosswalk
(unmapped replies pass through) and then through the alias table, which
replaces a whole label by its canonical spelling. A row matches when truth
and prediction are both non-null and exactly equal; a null on either side is
a mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reply_of(level_2: str = "level_2", level_1: str = "level_1") -> Column:
    """The reply that stands for level 2."""
    return F.coalesce(F.col(level_2), F.col(level_1))


def crosswalk_lookup(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk as a uniquely keyed lookup ``(_cw_key, _cw_value)``."""
    return crosswalk.groupBy(F.col("model_label").alias("_cw_key")).agg(
        F.min("reporting_label").alias("_cw_value")
    )


def alias_lookup(aliases: DataFrame) -> DataFrame:
    return aliases.groupBy(F.col("alias").alias("_al_key")).agg(F.min("label").alias("_al_value"))


def with_mapped(df: DataFrame, crosswalk: DataFrame, reply: Column, out: str = "mapped",
                flag: str | None = None) -> DataFrame:
    """Add the crosswalk translation of ``reply`` as ``out``; unmapped replies
    pass through. ``flag`` names an optional column that is true when an entry
    was used."""
    cw = crosswalk_lookup(crosswalk)
    joined = df.withColumn("_reply", reply).join(cw, F.col("_reply") == F.col("_cw_key"), "left")
    joined = joined.withColumn(out, F.coalesce(F.col("_cw_value"), F.col("_reply")))
    if flag:
        joined = joined.withColumn(flag, F.col("_cw_key").isNotNull())
    return joined.drop("_reply", "_cw_key", "_cw_value")


def with_alias(df: DataFrame, aliases: DataFrame, source: str, out: str) -> DataFrame:
    """Replace a whole value of ``source`` equal to an alias by its label."""
    al = alias_lookup(aliases)
    joined = df.join(al, F.col(source) == F.col("_al_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_al_value"), F.col(source))).drop(
        "_al_key", "_al_value"
    )


def with_prediction(runs: DataFrame, crosswalk: DataFrame, aliases: DataFrame,
                    out: str = "prediction", keep_mapped: bool = False) -> DataFrame:
    """Add the reporting prediction of each run row (crosswalk, then aliases)."""
    df = with_mapped(runs, crosswalk, reply_of(), out="_mapped")
    df = with_alias(df, aliases, "_mapped", out)
    if keep_mapped:
        return df.withColumnRenamed("_mapped", "mapped")
    return df.drop("_mapped")


def match_expr(truth: Column | str, prediction: Column | str) -> Column:
    """True when both sides are non-null and equal; never null."""
    t = F.col(truth) if isinstance(truth, str) else truth
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.coalesce(t == p, F.lit(False))


def scored_runs(runs: DataFrame, crosswalk: DataFrame, aliases: DataFrame,
                truth: str = "gt_category_2") -> DataFrame:
    """Run rows with ``prediction`` and ``match`` added."""
    return with_prediction(runs, crosswalk, aliases).withColumn(
        "match", match_expr(truth, "prediction")
    )
