"""What the confidence that a model states is worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.replies import confidence_of
from triagekit.operators import prepare as pp
from triagekit.operators.calibration import apply_calibration, learn_calibration
from triagekit.operators.predictions import scored_runs
from triagekit.plans.common import SCORED_RUNS_SQL, Tables
from triagekit.plans.evaluation_jobs import sql_confidence
from triagekit.session import new_run_dir

LEARNING_RUN = "r20260803_scored_a"
TARGET_RUN = "r20260810_scored_b"
BAR = 0.9


def calibrate_confidence(spark: SparkSession, root: str, learn_from: str = LEARNING_RUN, run_id: str = TARGET_RUN,
                         bar: float = BAR, model_path: str | None = None) -> DataFrame:
    """Turn the confidence stated in a run into the accuracy that an earlier run showed at that level.

    ``accept`` marks labels whose probability of being right reaches ``bar``, so
    nobody needs to check them. The learned function is stored in ``model_path``
    (default: a new folder); ``apply_calibration`` uses it on later runs.
    """
    t = Tables(spark, root)
    model_path = model_path or f"{new_run_dir(spark, 'calibrate_confidence')}/model"
    rows = t.run_results.where(F.col("run_id").isin(learn_from, run_id)).select(
        "run_id", "ticket_id", "row_no", "gt_category_2", "level_1", "level_2", "level_2_scored")
    last = pp.latest_per_key(rows, ["run_id", "ticket_id"], [F.col("row_no").desc()])
    stated = scored_runs(last, t.crosswalk, t.aliases).withColumn("confidence", confidence_of("level_2_scored"))
    target = stated.where(F.col("run_id") == run_id).select("ticket_id", "prediction", "confidence")
    if learn_calibration(stated.where(F.col("run_id") == learn_from), model_path):
        known = apply_calibration(target, model_path)
    else:
        known = target.withColumn("probability", F.lit(None).cast("double"))
    return known.withColumn("accept", F.coalesce(F.round("probability", 9) >= bar, F.lit(False)))


# The best never falling fit at a level is the highest, over all starts up to it, of the lowest mean from there to any end after it.
CALIBRATE_CONFIDENCE_SQL = SCORED_RUNS_SQL + f""",
last AS (SELECT *, {sql_confidence('level_2_scored')} AS confidence FROM scored
         QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1),
levels AS (SELECT confidence AS c, count(*) AS n, count(*) FILTER (WHERE match) AS k FROM last
           WHERE run_id = '{LEARNING_RUN}' AND confidence IS NOT NULL GROUP BY ALL),
means AS (SELECT a.c AS first, b.c AS last, sum(l.k) / sum(l.n)::DOUBLE AS mean
          FROM levels a JOIN levels b ON b.c >= a.c JOIN levels l ON l.c BETWEEN a.c AND b.c GROUP BY ALL),
lowest AS (SELECT l.c, m.first, min(m.mean) AS mean FROM levels l JOIN means m ON m.first <= l.c AND m.last >= l.c GROUP BY ALL),
fitted AS (SELECT c, max(mean) AS p FROM lowest GROUP BY c),
known AS (
  SELECT ticket_id, prediction, confidence,
         CASE WHEN confidence IS NOT NULL THEN coalesce((SELECT max(p) FROM fitted WHERE c <= confidence), (SELECT min(p) FROM fitted)) END
           AS probability
  FROM last WHERE run_id = '{TARGET_RUN}'
)
SELECT *, coalesce(round(probability, 9) >= {BAR}, false) AS accept FROM known
"""
