"""Where jobs keep durable data."""

from __future__ import annotations

from triagekit.session import new_run_dir, work_root


def test_run_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/job/") and b.startswith(root + "/job/")
    assert spark.sparkContext.getCheckpointDir()
