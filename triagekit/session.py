"""Session helpers: where jobs keep their durable intermediate data.

Jobs that materialize a stage (model replies, stream checkpoints, versioned
tables) write under the session's ``spark.checkpoint.dir``, the shared folder
a cluster names for reliable checkpoints. When a local session has none set,
a fresh temporary folder is created and registered, so local runs and tests
behave like a cluster with its own shared folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A local session without one gets a new temporary folder; a cluster session
    without one is an error, because executor-local folders do not survive the
    loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; jobs need a shared folder for durable stages"
        )
    root = tempfile.mkdtemp(prefix="triagekit-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the work root, for one job run."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def reply_folder(spark: SparkSession, job: str, root: str) -> str:
    """Where ``job`` keeps the model's replies for the tables in ``root``, the same in every run."""
    return f"{work_root(spark)}/{job}/replies-{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def local_session(app: str = "triagekit", cores: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (used by the CLI)."""
    n = cores or os.cpu_count() or 4
    return (
        SparkSession.builder.master(f"local[{n}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(n))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.speculation", "false")
        .getOrCreate()
    )
