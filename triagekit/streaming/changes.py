"""A table of per-batch changes, the sink of the streaming jobs.

Each micro-batch writes its changed rows as one partition named by the batch
id. A batch replayed after a restart overwrites its own partition, so it is
never counted twice. Readers take the newest version of each key.

Compaction writes the current rows up to some batch as a snapshot beside the
table; readers then take the newest complete snapshot plus only the batch
partitions after it (pruned by partition filter), so reads stay bounded by
the live keys and recent batches rather than by the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from triagekit.operators.prepare import latest_per_key
from triagekit.sources.csv_io import hadoop_fs
from triagekit.sources.tables import table_path

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write one micro-batch's changes; idempotent for a replayed batch."""
    (
        df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL).parquet(table_dir)
    )


def _snapshot_root(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, table_dir: str) -> tuple[int, str] | None:
    """``(upto, path)`` of the newest complete snapshot, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(_snapshot_root(table_dir))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            upto = int(name.split("=", 1)[1])
            if best is None or upto > best[0]:
                best = (upto, status.getPath().toString())
    return best


def _log(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    snap = _latest_snapshot(spark, table_dir)
    reader = spark.read.schema(StructType([*schema, StructField(BATCH_COL, LongType())])) if schema else spark.read
    log = reader.parquet(table_dir)
    if snap is None:
        return log
    upto, path = snap
    newer = log.where(F.col(BATCH_COL) > F.lit(upto))
    return spark.read.parquet(path).unionByName(newer)


def read_log(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """All rows written so far, repeats included, except what a snapshot has condensed."""
    return _log(spark, table_dir, schema).select(*schema.names)


def read_current(spark: SparkSession, table_dir: str, keys: Sequence[str],
                 newest_first: Sequence[Column] | None = None, schema: StructType | None = None,
                 before: int | None = None) -> DataFrame:
    """The newest row per key (by batch id unless an order is given).

    A table that may hold no rows yet needs its ``schema``. With ``before``, only
    batches before that one count.
    """
    order = list(newest_first) if newest_first else [F.col(BATCH_COL).desc()]
    log = _log(spark, table_dir, schema)
    if before is not None:
        log = log.where(F.col(BATCH_COL) < F.lit(before))
    return latest_per_key(log, list(keys), order).drop(BATCH_COL)


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str],
            newest_first: Sequence[Column] | None = None) -> int | None:
    """Write the current rows (with their batch ids) as a snapshot up to the
    newest batch; returns that batch id, or None for an empty table."""
    log = _log(spark, table_dir)
    upto = log.agg(F.max(BATCH_COL)).first()[0]
    if upto is None:
        return None
    order = list(newest_first) if newest_first else [F.col(BATCH_COL).desc()]
    current = latest_per_key(log.where(F.col(BATCH_COL) <= F.lit(upto)), list(keys), order)
    current.write.mode("overwrite").parquet(f"{_snapshot_root(table_dir)}/upto={int(upto)}")
    return int(upto)


def table_files(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Folder and file pattern under which a stored table streams: the table's own folder, or its one file."""
    path = table_path(root, name)
    _, fs, location = hadoop_fs(spark, path)
    return (path, None) if fs.getFileStatus(location).isDirectory() else (root, f"{name}.parquet")


def file_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(source_dir)
