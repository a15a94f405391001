"""Reading the corpus tables and keeping intermediate results durable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.backends.stage import ship_package
from triagekit.session import new_run_dir, work_root
from triagekit.sources.tables import table_path

__all__ = ["prepare", "read", "staged"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def prepare(spark: SparkSession) -> None:
    """Register the shared checkpoint folder and make the package importable by Python workers."""
    work_root(spark)
    ship_package(spark)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later reads need neither the executors that computed it nor a second
    computation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
