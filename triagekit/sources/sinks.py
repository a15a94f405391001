"""Writers for job outputs.

Stage outputs are written once and read back, so that expensive upstream work
(model calls above all) is never recomputed when a result feeds two branches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from triagekit.operators.predictions import match_expr, with_alias
from triagekit.sources.csv_io import hadoop_fs

# Folder prefix of a merged table's buckets, and the file that lists where their current rows are.
_BUCKET = "_bucket"
_STATE = "_current"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, packed tightly, and return a DataFrame reading it back."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_predictions(predictions: DataFrame, out_dir: str, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write all predictions once, then the mismatching rows derived from the
    written table (a null on either side is a mismatch; an alias of the true
    label is not).

    Returns readers for both tables.
    """
    spark = predictions.sparkSession
    all_path, wrong_path = f"{out_dir}/predictions", f"{out_dir}/mismatches"
    written = materialize(predictions, all_path)
    named = with_alias(written, aliases, "level_2_category_2", "_prediction")
    write_parquet(named.where(~match_expr("gt_category_2", "_prediction")).drop("_prediction"), wrong_path)
    return written, spark.read.parquet(wrong_path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table, creating it on first use."""
    df.write.mode("append").parquet(path)


def write_report_tables(out_dir: str, **reports: DataFrame) -> dict[str, str]:
    """Publish named report tables under one run folder; returns their paths."""
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{out_dir}/{name}"
        write_parquet(df, paths[name])
    return paths


def write_run_version(df: DataFrame, table_dir: str, version_col: str = "run_id") -> None:
    """Write rows into a table with one version (partition) per ``version_col``
    value; rewriting a version replaces only that version's files."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(version_col)
        .parquet(table_dir)
    )


def read_versions(spark: SparkSession, table_dir: str, version_col: str = "run_id") -> DataFrame:
    """Read all versions of a versioned table; a filter on the version column
    prunes to that version's files. Versions are strings, whatever they look like."""
    stored = spark.read.parquet(table_dir).schema
    fields = [StructField(f.name, StringType()) if f.name == version_col else f for f in stored]
    return spark.read.schema(StructType(fields)).parquet(table_dir)


def _merged_state(spark: SparkSession, table_dir: str) -> tuple[int, dict]:
    """The number of the next version of a merged table, and where each bucket's current rows are."""
    jvm, fs, folder = hadoop_fs(spark, table_dir)
    versions = sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []
    following = int(versions[-1][1:]) + 1 if versions else 0
    for version in reversed(versions):
        state = folder.suffix(f"/{version}/{_STATE}")
        if fs.exists(state):
            stream = fs.open(state)
            try:
                return following, json.loads(jvm.java.lang.String(stream.readAllBytes(), "UTF-8"))
            finally:
                stream.close()
    return following, {}


def read_merged(spark: SparkSession, table_dir: str, schema: StructType, only: Sequence[int] | None = None) -> DataFrame:
    """The current rows of a table kept by :func:`merge_rows`, or those of ``only`` some buckets."""
    current = _merged_state(spark, table_dir)[1].get("current", {})
    paths = [f"{table_dir}/{version}/{_BUCKET}={bucket}" for bucket, version in current.items()
             if only is None or int(bucket) in only]
    if not paths:  # made without a Python worker
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return spark.read.schema(schema).parquet(*paths)


def merge_rows(batch: DataFrame, table_dir: str, keys: Sequence[str], winners: Callable[[DataFrame], DataFrame],
               buckets: int = 32) -> DataFrame:
    """Merge ``batch`` into the table in ``table_dir`` and return the stored result.

    ``winners`` keeps one row per value of ``keys``. Rows are filed in ``buckets``
    by a hash of their keys (a table keeps the number it began with), and a merge
    writes only the buckets that its batch has rows for, as a new numbered version.
    The file written last says where each bucket's current rows are, so a stopped
    merge leaves the table as it was. Merging a batch again, or an older one late,
    changes nothing. One merge runs at a time.
    """
    spark = batch.sparkSession
    number, state = _merged_state(spark, table_dir)
    total = state.get("buckets", buckets)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(total)).cast("int")
    touched = [row[0] for row in batch.select(bucket).distinct().collect()]
    stored = read_merged(spark, table_dir, batch.schema, touched)
    merged = winners(stored.unionByName(batch)).select(*batch.columns, bucket.alias(_BUCKET))
    version = f"v{number:09d}"
    merged.hint("rebalance", F.col(_BUCKET)).write.partitionBy(_BUCKET).parquet(f"{table_dir}/{version}")
    state = {"buckets": total, "current": state.get("current", {}) | {str(b): version for b in touched}}
    _, fs, folder = hadoop_fs(spark, f"{table_dir}/{version}")
    begun = folder.suffix(f"/{_STATE}-begun")
    stream = fs.create(begun)
    stream.write(bytearray(json.dumps(state).encode()))
    stream.close()
    fs.rename(begun, folder.suffix(f"/{_STATE}"))
    return read_merged(spark, table_dir, batch.schema)


def write_partitioned_by_rank(df: DataFrame, path: str, rank_col: str = "pair_rank") -> None:
    """One folder of rows per top pair; a pair with many rows is written by several tasks."""
    df.hint("rebalance", F.col(rank_col)).write.mode("errorifexists").partitionBy(rank_col).parquet(path)
