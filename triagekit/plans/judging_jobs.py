"""A second opinion on tickets where the human label and the prediction differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triagekit.backends.base import BackendFactory
from triagekit.backends.offline import keyword_factory
from triagekit.backends.prompts import JUDGE_PROMPT, NEITHER
from triagekit.backends.stage import call_model
from triagekit.functions.text import is_blank, trim_space
from triagekit.operators import prepare as pp
from triagekit.operators.inference import LABEL_CAP
from triagekit.operators.predictions import with_prediction
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir, reply_folder
from triagekit.sources.sinks import append_rows, materialize, merge_rows, read_merged

CASE = ["ticket_id", "truth", "prediction"]
VERDICT_DDL = "ticket_id BIGINT, truth STRING, prediction STRING, verdict STRING"


def open_mismatches(runs: DataFrame, tickets: DataFrame, reviews: DataFrame, crosswalk: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each different mismatch of tickets that nobody reviewed, with the number of runs that show it.

    A run's last row for a ticket counts. ``exported_at`` is that of the ticket's
    latest export with a transcript; tickets without one are left out.
    """
    rows = runs.select("run_id", "ticket_id", "row_no", "gt_category_2", "level_1", "level_2")
    last = with_prediction(pp.latest_per_key(rows, ["run_id", "ticket_id"], [F.col("row_no").desc()]), crosswalk, aliases)
    cases = last.where("gt_category_2 <> prediction").groupBy("ticket_id", F.col("gt_category_2").alias("truth"), "prediction").agg(
        F.count("*").alias("runs"))
    readable = pp.current_tickets(tickets.where(~is_blank("text")).select("ticket_id", "exported_at"))
    return cases.join(reviews.select("ticket_id"), "ticket_id", "left_anti").join(readable, "ticket_id")


def verdict_of(reply: str) -> F.Column:
    """``truth``, ``prediction`` or ``neither``, as the reply names a label; null if it names none of them or fits both.

    Case and surrounding space count only where the two labels differ in nothing else.
    """
    said, truth, prediction = (F.upper(trim_space(c)) for c in (reply, "truth", "prediction"))
    return (F.when(F.col(reply) == F.col("truth"), "truth").when(F.col(reply) == F.col("prediction"), "prediction")
            .when((said == truth) & (said != prediction), "truth").when((said == prediction) & (said != truth), "prediction")
            .when((said == NEITHER) & (said != truth), "neither"))


def judge_mismatches(spark: SparkSession, root: str, factory: BackendFactory | None = None, store: str | None = None) -> DataFrame:
    """Let a model decide for every unreviewed mismatch whether the human label or the prediction fits the chat.

    The model reads the whole transcript and both labels, in an order that a hash
    decides, and does not learn which one a person gave. ``wrong_gt`` is the review
    mark that follows. Verdicts are kept in ``store`` (default: one table for each
    ``root``) and are not asked for again; a case whose call failed stays open.
    All calls are logged beside it. Give each judging model its own ``store``.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "judge_mismatches")
    store = store or f"{reply_folder(spark, 'judge_mismatches', root)}/verdicts"
    first = F.pmod(F.xxhash64(*CASE), F.lit(2)) == 0
    cases = materialize(open_mismatches(t.run_results, t.tickets, t.reviews, t.crosswalk, t.aliases).withColumn("truth_first", first),
                        f"{out}/cases")
    judged = read_merged(spark, store, StructType.fromDDL(VERDICT_DDL))
    due = cases.join(judged, CASE, "left_anti").join(
        t.tickets.where(~is_blank("text")).select("ticket_id", "exported_at", "text"), ["ticket_id", "exported_at"]).dropDuplicates(CASE)
    labels = F.when(F.col("truth_first"), F.array("truth", "prediction", F.lit(NEITHER))).otherwise(
        F.array("prediction", "truth", F.lit(NEITHER)))
    replies = materialize(call_model(
        due.withColumn("_labels", labels), factory or keyword_factory(), keys=CASE, system=JUDGE_PROMPT, user="text",
        max_tokens=LABEL_CAP, options_of="_labels", journal=f"{store}_replies"), f"{out}/replies")
    append_rows(replies.where("called").drop("called"), f"{store}_calls")
    new = replies.where("error IS NULL").select(*CASE, verdict_of("reply").alias("verdict"))
    verdicts = merge_rows(materialize(new, f"{out}/verdicts"), store, CASE, _clear_first)
    mark = F.when(F.col("verdict") == "prediction", F.col("prediction")).when(F.col("verdict") == "neither", "1")
    return cases.join(verdicts, CASE, "left").select(*CASE, "runs", "truth_first", "verdict", mark.alias("wrong_gt"))


def _clear_first(rows: DataFrame) -> DataFrame:
    """One verdict per case, a clear one if there is any."""
    return pp.latest_per_key(rows, CASE, [F.col("verdict").isNotNull().desc(), F.col("verdict")])
