"""Business-tree lookups for predictions.

The business tree may list a child under two parents, so each lookup is first
reduced to one row per key (first parent by ordinal for the cleaned lookup,
last division for the nested one). Joining a uniquely keyed dimension never
adds rows to the run table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.functions.text import clean_label


def parent_by_clean_child(business_tree: DataFrame) -> DataFrame:
    """``(_bt_key, _bt_parent)``: the first parent, by ordinal, of each cleaned child."""
    return business_tree.groupBy(clean_label("child").alias("_bt_key")).agg(
        F.min_by("parent", "ordinal").alias("_bt_parent")
    )


def division_by_leaf(business_tree: DataFrame) -> DataFrame:
    """``(_leaf, _division)``: the lower-cased division of the last row, by
    ordinal, holding each lower-cased child."""
    return business_tree.groupBy(F.lower("child").alias("_leaf")).agg(
        F.lower(F.max_by("division", "ordinal")).alias("_division")
    )


def with_business_parent(df: DataFrame, business_tree: DataFrame, label: str = "prediction",
                         out: str = "ai_category_1") -> DataFrame:
    """Add the business parent whose cleaned child equals the cleaned label."""
    dim = parent_by_clean_child(business_tree)
    joined = df.join(dim, clean_label(label) == F.col("_bt_key"), "left")
    return joined.withColumnRenamed("_bt_parent", out).drop("_bt_key")


def with_division(df: DataFrame, business_tree: DataFrame, label: str = "prediction") -> DataFrame:
    """Add ``leaf`` (lower-cased label) and its top ``division``."""
    dim = division_by_leaf(business_tree)
    with_leaf = df.withColumn("leaf", F.lower(label))
    return with_leaf.join(dim, F.col("leaf") == F.col("_leaf"), "left").withColumnRenamed(
        "_division", "division").drop("_leaf")
