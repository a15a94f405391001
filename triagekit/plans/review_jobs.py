"""What reviewers' marks and agreeing runs say about labels, and a more lenient reading of replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import percent, trim_space
from triagekit.operators import prepare as pp
from triagekit.operators.predictions import match_expr, reply_of, with_alias, with_mapped, with_prediction
from triagekit.operators.taxonomy import children_by_parent
from triagekit.plans.common import SCORED_RUNS_SQL, Tables, sql_percent
from triagekit.plans.ticket_jobs import CURRENT_REVIEWS_SQL


def majority_votes(predictions: DataFrame) -> DataFrame:
    """The class that most runs name for each ticket of ``predictions(run_id, ticket_id, prediction)``.

    Returns ``suggested``, ``votes`` and ``voting_runs`` for tickets on which at
    least two runs, and more than half of those with a prediction, agree.
    """
    named = predictions.where("prediction IS NOT NULL").groupBy("ticket_id", "prediction").agg(F.count("*").alias("votes"))
    polled = named.groupBy("ticket_id").agg(
        F.max_by("prediction", "votes").alias("suggested"), F.max("votes").alias("votes"), F.sum("votes").alias("voting_runs"))
    return polled.where("votes >= 2 AND 2 * votes > voting_runs")


def label_review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Unreviewed tickets whose human label is doubtful because runs agree on another class, with the transcript."""
    t = Tables(spark, root)
    rows = t.run_results.select("run_id", "ticket_id", "row_no", "level_1", "level_2")
    last = pp.latest_per_key(rows, ["run_id", "ticket_id"], [F.col("row_no").desc()])
    agreed = majority_votes(with_prediction(last, t.crosswalk, t.aliases))
    agreed = agreed.join(pp.known_labels(t.crosswalk), F.col("suggested") == F.col("_label"), "left_semi").join(
        t.reviews.select("ticket_id"), "ticket_id", "left_anti")
    labels = pp.current_tickets(t.tickets.select("ticket_id", "exported_at", "category_2"))
    doubtful = labels.join(agreed, "ticket_id").where(~F.col("category_2").eqNullSafe(F.col("suggested")))
    return pp.attach_text(t.tickets, doubtful).select("ticket_id", "category_2", "suggested", "votes", "voting_runs", "text")


LABEL_REVIEW_QUEUE_SQL = SCORED_RUNS_SQL + """,
last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1),
named AS (SELECT ticket_id, prediction, count(*) AS votes FROM last WHERE prediction IS NOT NULL GROUP BY ALL),
agreed AS (
  SELECT *, sum(votes) OVER (PARTITION BY ticket_id) AS voting_runs FROM named
  QUALIFY votes >= 2 AND 2 * votes > sum(votes) OVER (PARTITION BY ticket_id)
),
cur AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1)
SELECT a.ticket_id, c.category_2, a.prediction AS suggested, a.votes::BIGINT AS votes,
       a.voting_runs::BIGINT AS voting_runs, c.text
FROM agreed a JOIN cur c ON c.ticket_id = a.ticket_id
WHERE a.prediction IN (SELECT reporting_label FROM crosswalk) AND a.ticket_id NOT IN (SELECT ticket_id FROM reviews)
  AND c.category_2 IS DISTINCT FROM a.prediction
"""


def corrected_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Score every run against the truths that reviewers corrected; truths disputed without a correction are left out."""
    t = Tables(spark, root)
    runs = with_prediction(t.run_results.select("run_id", "ticket_id", "gt_category_2", "level_1", "level_2"), t.crosswalk, t.aliases)
    marks = pp.current_reviews(t.reviews).where("disputed").join(
        pp.known_labels(t.crosswalk), F.col("wrong_gt") == F.col("_label"), "left").select(
        "ticket_id", F.lit(True).alias("_disputed"), F.col("_label").alias("_correction"))
    rows = runs.join(marks, "ticket_id", "left")
    corrected = F.col("_correction").isNotNull()
    kept = F.col("_disputed").isNull() | corrected
    truth = F.coalesce("_correction", "gt_category_2")
    totals = rows.groupBy("run_id").agg(
        F.count("*").alias("total_records"), F.count_if(~kept).alias("left_out"),
        F.count_if(corrected & ~F.col("_correction").eqNullSafe(F.col("gt_category_2"))).alias("corrected"),
        F.count_if(kept & match_expr(truth, "prediction")).alias("matches"),
        F.count_if(match_expr("gt_category_2", "prediction")).alias("_original"))
    return totals.withColumn("_kept", F.col("total_records") - F.col("left_out")).select(
        "run_id", "total_records", "left_out", "corrected", "matches", percent("matches", "_kept").alias("accuracy"),
        percent("_original", "total_records").alias("original_accuracy"))


CORRECTED_ACCURACY_SQL = SCORED_RUNS_SQL.replace("WITH cw AS", CURRENT_REVIEWS_SQL.strip() + ",\ncw AS") + f""",
judged AS (
  SELECT s.run_id, s.gt_category_2, s.prediction,
         rv.wrong_gt IS NULL OR rv.wrong_gt IN (SELECT reporting_label FROM crosswalk) AS kept,
         coalesce(rv.wrong_gt, s.gt_category_2) AS truth
  FROM scored s LEFT JOIN rv ON rv.ticket_id = s.ticket_id
),
totals AS (
  SELECT run_id, count(*)::BIGINT AS total_records, count(*) FILTER (WHERE NOT kept)::BIGINT AS left_out,
         count(*) FILTER (WHERE kept AND truth IS DISTINCT FROM gt_category_2)::BIGINT AS corrected,
         count(*) FILTER (WHERE kept AND truth = prediction)::BIGINT AS matches,
         count(*) FILTER (WHERE gt_category_2 = prediction)::BIGINT AS original
  FROM judged GROUP BY run_id
)
SELECT run_id, total_records, left_out, corrected, matches,
       {sql_percent('matches', 'total_records - left_out')} AS accuracy,
       {sql_percent('original', 'total_records')} AS original_accuracy
FROM totals
"""


def tidied(reply: str) -> F.Column:
    """A reply without surrounding white space, in upper case."""
    return F.upper(trim_space(reply))


def resolve_replies(spark: SparkSession, root: str) -> DataFrame:
    """Match recorded replies to the menus whatever their case and surrounding spaces, and score the rows on that reading.

    An exact crosswalk entry goes before one that only the tidied reply finds;
    of several such entries the first in binary order counts.
    """
    t = Tables(spark, root)
    edges = children_by_parent(t.taxonomy_sheet).select("parent", F.explode("children").alias("child"))
    exact = edges.select(F.col("parent").alias("_p"), F.col("child").alias("_c"), F.lit(True).alias("level_2_exact")).distinct()
    loose = edges.select(tidied("parent").alias("_lp"), tidied("child").alias("_lc"), F.lit(True).alias("level_2_on_menu")).distinct()
    parents = edges.select(tidied("parent").alias("_pp"), F.lit(True).alias("level_1_on_menu")).distinct()
    entries = t.crosswalk.where("model_label IS NOT NULL").groupBy(tidied("model_label").alias("_entry")).agg(
        F.min_by("reporting_label", "model_label").alias("_loose"))
    runs = t.run_results.select("run_id", "row_no", "gt_category_2", "level_1", "level_2").withColumns(
        {"_l1": tidied("level_1"), "_l2": tidied("level_2"), "_reply": reply_of()})
    rows = (
        runs.join(parents, F.col("_l1") == F.col("_pp"), "left")
        .join(exact, (F.col("level_1") == F.col("_p")) & (F.col("level_2") == F.col("_c")), "left")
        .join(loose, (F.col("_l1") == F.col("_lp")) & (F.col("_l2") == F.col("_lc")), "left")
        .join(entries, tidied("_reply") == F.col("_entry"), "left")
        .withColumnRenamed("_reply", "_said")
    )
    rows = with_mapped(rows, t.crosswalk, F.col("_said"), out="_exact", flag="_found")
    rows = rows.withColumn("_mapped", F.when(F.col("_found"), F.col("_exact")).otherwise(F.coalesce("_loose", "_said")))
    flags = ["level_1_on_menu", "level_2_exact", "level_2_on_menu"]
    return with_alias(rows, t.aliases, "_mapped", "prediction").select(
        "run_id", "row_no", *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in flags), "prediction",
        match_expr("gt_category_2", "prediction").alias("match"))


_TIDIED = "upper(regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g'))"

RESOLVE_REPLIES_SQL = f"""
WITH filled AS (
  SELECT row_no, level_2, upper(last_value(level_1 IGNORE NULLS) OVER (ORDER BY row_no)) AS parent,
         upper(replace(level_2, '_', ' ')) AS child, level_2_description FROM taxonomy_sheet
),
edges AS (SELECT DISTINCT parent, child FROM filled WHERE parent IS NOT NULL AND level_2 IS NOT NULL AND level_2_description IS NOT NULL),
read AS (SELECT *, coalesce(level_2, level_1) AS reply FROM run_results),
mapped AS (
  SELECT r.*, coalesce(
    (SELECT min(reporting_label) FROM crosswalk WHERE model_label = r.reply),
    (SELECT arg_min(reporting_label, model_label) FROM crosswalk WHERE {_TIDIED.format(c='model_label')} = {_TIDIED.format(c='r.reply')}),
    r.reply) AS label
  FROM read r
),
named AS (SELECT m.*, coalesce((SELECT min(a.label) FROM aliases a WHERE a.alias = m.label), m.label) AS prediction FROM mapped m)
SELECT run_id, row_no,
       coalesce({_TIDIED.format(c='level_1')} IN (SELECT {_TIDIED.format(c='parent')} FROM edges), false) AS level_1_on_menu,
       EXISTS (SELECT 1 FROM edges e WHERE e.parent = level_1 AND e.child = level_2) AS level_2_exact,
       EXISTS (SELECT 1 FROM edges e WHERE {_TIDIED.format(c='e.parent')} = {_TIDIED.format(c='level_1')}
               AND {_TIDIED.format(c='e.child')} = {_TIDIED.format(c='level_2')}) AS level_2_on_menu,
       prediction, coalesce(prediction = gt_category_2, false) AS match
FROM named
"""
