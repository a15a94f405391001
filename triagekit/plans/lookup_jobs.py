"""Jobs that place predictions in the business hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import percent
from triagekit.operators.lookups import with_business_parent, with_division
from triagekit.operators.predictions import match_expr, scored_runs
from triagekit.plans.common import SCORED_RUNS_SQL, Tables


def _scored(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return scored_runs(t.run_results, t.crosswalk, t.aliases)


def enrich_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each run row with its business parent, reporting prediction and match flag."""
    t = Tables(spark, root)
    df = with_business_parent(_scored(spark, root), t.business_tree)
    return df.select(
        "run_id", "row_no", "ticket_id", "gt_category_1", "gt_category_2",
        F.col("prediction").alias("level_2_category_2"), "ai_category_1",
        F.col("prediction").alias("ai_category_2"), "match",
    )


_CLEAN = "regexp_replace(lower({x}), '[^\\p{{L}}\\p{{N}}_\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]', '', 'g')"

_BUSINESS_PARENT = f""",
bt AS (SELECT {_CLEAN.format(x='child')} AS k, arg_min(parent, ordinal) AS parent FROM business_tree GROUP BY 1),
enriched AS (SELECT s.*, bt.parent AS ai_category_1 FROM scored s LEFT JOIN bt ON bt.k = {_CLEAN.format(x='s.prediction')})
"""

ENRICH_PREDICTIONS_SQL = SCORED_RUNS_SQL + _BUSINESS_PARENT + """
SELECT run_id, row_no, ticket_id, gt_category_1, gt_category_2, prediction AS level_2_category_2,
       ai_category_1, prediction AS ai_category_2, match
FROM enriched
"""


def parent_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct prediction, the first business parent of its cleaned form."""
    t = Tables(spark, root)
    preds = _scored(spark, root).select("prediction").distinct()
    return with_business_parent(preds, t.business_tree).select("prediction", "ai_category_1")


PARENT_LOOKUP_SQL = SCORED_RUNS_SQL + _BUSINESS_PARENT + """
SELECT DISTINCT prediction, ai_category_1 FROM enriched
"""


def parent_lookup_nested(spark: SparkSession, root: str) -> DataFrame:
    """For each distinct prediction, its lower-cased leaf and top division."""
    t = Tables(spark, root)
    preds = _scored(spark, root).where(F.col("prediction").isNotNull()).select("prediction").distinct()
    return with_division(preds, t.business_tree).select("prediction", "leaf", "division")


PARENT_LOOKUP_NESTED_SQL = SCORED_RUNS_SQL + """,
dv AS (SELECT lower(child) AS leaf, lower(arg_max(division, ordinal)) AS division FROM business_tree GROUP BY 1)
SELECT p.prediction, lower(p.prediction) AS leaf, dv.division
FROM (SELECT DISTINCT prediction FROM scored WHERE prediction IS NOT NULL) p
LEFT JOIN dv ON dv.leaf = lower(p.prediction)
"""


def parent_level_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how often the implied business parent equals the true parent."""
    t = Tables(spark, root)
    df = with_business_parent(_scored(spark, root), t.business_tree)
    agg = df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ai_category_1").alias("parent_found"),
        F.count_if(match_expr("ai_category_1", "gt_category_1")).alias("parent_matches"),
        F.count_if("match").alias("child_matches"),
    )
    return agg.select("run_id", "rows", "parent_found", "parent_matches", "child_matches",
                      percent("parent_matches", "rows").alias("parent_accuracy"))


PARENT_LEVEL_ACCURACY_SQL = SCORED_RUNS_SQL + _BUSINESS_PARENT + """
SELECT run_id, count(*)::BIGINT AS rows, count(ai_category_1)::BIGINT AS parent_found,
       count(*) FILTER (WHERE ai_category_1 = gt_category_1)::BIGINT AS parent_matches,
       count(*) FILTER (WHERE match)::BIGINT AS child_matches,
       100.0::DOUBLE * count(*) FILTER (WHERE ai_category_1 = gt_category_1) / count(*) AS parent_accuracy
FROM enriched GROUP BY run_id
"""
