"""Shared helpers for jobs: table access and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.sources.tables import read_table


class Tables:
    """Lazy access to the project tables under one folder: ``Tables(spark, root).tickets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def sql_percent(n: str, d: str) -> str:
    """SQL for ``100 * n / d`` as a double, null when d is 0."""
    return f"CASE WHEN ({d}) > 0 THEN 100.0::DOUBLE * ({n}) / ({d}) END"


def sql_percent_text(n: str, d: str) -> str:
    """SQL for the half-up two-decimal percentage text, null when d is 0."""
    h = f"(({n}) * 20000 + ({d})) // (2 * ({d}))"
    return (
        f"CASE WHEN {d} > 0 THEN CAST({h} // 100 AS VARCHAR) || '.' || "
        f"lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || '%' END"
    )


# Run rows with the reporting prediction: the reply (level_2, else level_1)
# through the crosswalk, unmapped replies passing through, then the aliases.
SCORED_RUNS_SQL = """
WITH cw AS (SELECT model_label, min(reporting_label) AS reporting_label FROM crosswalk GROUP BY model_label),
al AS (SELECT alias, min(label) AS label FROM aliases GROUP BY alias),
mapped AS (
  SELECT r.*, coalesce(r.level_2, r.level_1) AS reply,
         coalesce(cw.reporting_label, coalesce(r.level_2, r.level_1)) AS mapped,
         cw.model_label IS NOT NULL AS crosswalk_used
  FROM run_results r LEFT JOIN cw ON cw.model_label = coalesce(r.level_2, r.level_1)
),
scored AS (
  SELECT m.*, coalesce(al.label, m.mapped) AS prediction,
         coalesce(m.gt_category_2 = coalesce(al.label, m.mapped), false) AS match
  FROM mapped m LEFT JOIN al ON al.alias = m.mapped
)
"""
