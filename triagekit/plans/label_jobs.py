"""Which label to report for a ticket, and how right runs would be on everyday tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators import prepare as pp
from triagekit.operators.predictions import scored_runs, with_prediction
from triagekit.plans.common import SCORED_RUNS_SQL, Tables
from triagekit.plans.ticket_jobs import CURRENT_REVIEWS_SQL


def _current_labels(tickets: DataFrame) -> DataFrame:
    return pp.current_tickets(tickets.select("ticket_id", "exported_at", "category_2")).drop("exported_at")


def final_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label per ticket for reporting, and where it comes from.

    A reviewer's correction goes first, then the human label if no reviewer
    disputes it, then what the latest run says instead, each only if the
    crosswalk can report it; other tickets have no label.
    """
    t = Tables(spark, root)
    known = pp.known_labels(t.crosswalk)
    human = _current_labels(t.tickets).join(
        known.withColumnRenamed("_label", "_human"), F.col("category_2") == F.col("_human"), "left")
    marks = pp.current_reviews(t.reviews).where("disputed").join(
        known, F.col("wrong_gt") == F.col("_label"), "left").select(
        "ticket_id", F.lit(True).alias("_disputed"), F.col("_label").alias("_review"))
    runs = with_prediction(t.run_results.select("ticket_id", "run_id", "row_no", "level_1", "level_2"), t.crosswalk, t.aliases)
    said = runs.join(known, F.col("prediction") == F.col("_label"), "left_semi").join(_current_labels(t.tickets), "ticket_id").where(
        ~F.col("prediction").eqNullSafe(F.col("category_2"))).groupBy("ticket_id").agg(
        F.max(F.struct("run_id", "row_no", "prediction")).alias("_model"))
    source = (
        F.when(F.col("_review").isNotNull(), "review")
        .when(F.col("_disputed").isNull() & F.col("_human").isNotNull(), "human")
        .when(F.col("_model").isNotNull(), "model").otherwise("none")
    )
    label = F.when(F.col("source") == "review", F.col("_review")).when(F.col("source") == "human", F.col("_human")).when(
        F.col("source") == "model", F.col("_model.prediction"))
    return human.join(marks, "ticket_id", "left").join(said, "ticket_id", "left").withColumn("source", source).select(
        "ticket_id", label.alias("label"), "source", F.when(F.col("source") == "model", F.col("_model.run_id")).alias("run_id"))


_CURRENT = "cur AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1)"

FINAL_LABELS_SQL = SCORED_RUNS_SQL.replace("WITH cw AS", CURRENT_REVIEWS_SQL.strip() + ",\ncw AS") + f""",
{_CURRENT},
known AS (SELECT DISTINCT reporting_label AS label FROM crosswalk),
said AS (
  SELECT s.ticket_id, s.run_id, s.prediction FROM scored s JOIN cur c ON c.ticket_id = s.ticket_id
  WHERE s.prediction IN (FROM known) AND s.prediction IS DISTINCT FROM c.category_2
  QUALIFY row_number() OVER (PARTITION BY s.ticket_id ORDER BY s.run_id DESC, s.row_no DESC) = 1
),
judged AS (
  SELECT c.ticket_id, c.category_2, rv.wrong_gt, s.prediction, s.run_id,
         CASE WHEN coalesce(rv.wrong_gt IN (FROM known), false) THEN 'review'
              WHEN rv.wrong_gt IS NULL AND coalesce(c.category_2 IN (FROM known), false) THEN 'human'
              WHEN s.ticket_id IS NOT NULL THEN 'model' ELSE 'none' END AS source
  FROM cur c LEFT JOIN rv ON rv.ticket_id = c.ticket_id LEFT JOIN said s ON s.ticket_id = c.ticket_id
)
SELECT ticket_id, CASE source WHEN 'review' THEN wrong_gt WHEN 'human' THEN category_2 WHEN 'model' THEN prediction END AS label,
       source, CASE WHEN source = 'model' THEN run_id END AS run_id
FROM judged
"""


def expected_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How accurate each run would be on everyday tickets.

    Samples are balanced by class, so each class's accuracy is weighed by its
    share of all tickets instead. ``margin`` is half the width of the 95%
    interval, ``coverage`` the share of labelled tickets whose class the run has.
    """
    t = Tables(spark, root)
    rows = t.run_results.select("run_id", "ticket_id", "row_no", "gt_category_2", "level_1", "level_2")
    last = pp.latest_per_key(rows, ["run_id", "ticket_id"], [F.col("row_no").desc()]).where("gt_category_2 IS NOT NULL")
    classes = scored_runs(last, t.crosswalk, t.aliases).groupBy("run_id", "gt_category_2").agg(
        F.count("*").alias("n"), F.count_if("match").alias("right"))
    everyday = _current_labels(t.tickets).where("category_2 IS NOT NULL").groupBy("category_2").agg(F.count("*").alias("t"))
    labelled = everyday.agg(F.sum("t")).first()[0] or 0
    p, t_all = F.col("right") / F.col("n"), F.sum("t")
    totals = classes.join(everyday, F.col("gt_category_2") == F.col("category_2"), "left").fillna(0, ["t"]).groupBy("run_id").agg(
        F.sum("n").alias("tickets"), F.sum("right").alias("right"), t_all.alias("t"), F.sum(F.col("t") * p).alias("weighed"),
        F.sum(F.col("t") * F.col("t") * p * (1 - p) / F.col("n")).alias("variance"))
    return totals.select(
        "run_id", "tickets", (100.0 * F.col("right") / F.col("tickets")).alias("sample_accuracy"),
        F.try_divide(100.0 * F.col("weighed"), F.col("t")).alias("expected_accuracy"),
        F.try_divide(196.0 * F.sqrt("variance"), F.col("t")).alias("margin"),
        F.try_divide(100.0 * F.col("t"), F.lit(labelled)).alias("coverage"))


EXPECTED_ACCURACY_SQL = SCORED_RUNS_SQL + f""",
{_CURRENT},
last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1),
classes AS (
  SELECT run_id, gt_category_2, count(*) AS n, avg(match::INT) AS p,
         (SELECT count(*) FROM cur WHERE category_2 = gt_category_2) AS t
  FROM last WHERE gt_category_2 IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, t / nullif(sum(t) OVER (PARTITION BY run_id), 0) AS w FROM classes)
SELECT run_id, sum(n)::BIGINT AS tickets, 100 * sum(n * p) / sum(n) AS sample_accuracy, 100 * sum(w * p) AS expected_accuracy,
       196 * sqrt(sum(w * w * p * (1 - p) / n)) AS margin,
       100 * sum(t) / nullif((SELECT count(category_2) FROM cur), 0)::DOUBLE AS coverage
FROM shares GROUP BY run_id
"""
