"""Row numbers within groups.

``rank_rows`` sends a whole group to one task, which suits aggregated tables.
``rank_large_groups`` is for raw rows, where one group (the most frequent
confusion pair, a whole run) can hold a large share of all rows: it partitions
by range on the full ordering, so a large group spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.operators.dims import broadcast_known_small
from triagekit.session import work_root


def rank_rows(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add a 1-based ``out`` numbering the rows of each group of an aggregated table in ``order``."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("long"))


def rank_large_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], out: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``out`` numbering the rows of few, possibly huge groups in ``order``.

    ``order`` must make the ordering total within a group (end it with a
    unique key); the numbering is then independent of the input partitioning.
    Rows whose group is null form a group of their own. Each task numbers its
    rows; a table of at most one row per partition and one per group supplies
    the offsets and is broadcast.
    """
    spark = df.sparkSession
    work_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    ).checkpoint(eager=True)
    groups = [F.col(g).alias(f"_group_{i}") for i, g in enumerate(group_cols)]
    names = [f"_group_{i}" for i in range(len(groups))]
    stats = ranged.groupBy(F.col("_pid").alias("_part"), *groups).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    same = [F.col(g).eqNullSafe(F.col(name)) for g, name in zip(group_cols, names)]
    joined = ranged.join(broadcast_known_small(stats), reduce(Column.__and__, same, F.col("_pid") == F.col("_part")))
    return joined.withColumn(out, F.col("_offset") + F.col("_mid") - F.col("_first") + 1).drop(
        "_pid", "_mid", "_part", "_first", "_offset", *names)
