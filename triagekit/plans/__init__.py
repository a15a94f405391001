"""Runnable jobs. Each public job takes ``(spark, root)``, where ``root`` is the
folder holding the project tables as ``{name}.parquet``, and returns a
DataFrame. Jobs that publish tables write them under a fresh folder in the
session's checkpoint directory.

Reference SQL constants (``*_SQL``) state, in DuckDB syntax over views named
after the tables, what a job returns; the tests compare the jobs with them.
"""
