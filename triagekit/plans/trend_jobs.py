"""Trends across time and runs: class drift, confusions per run, cost of a right answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.text import percent
from triagekit.operators import evaluation as ev
from triagekit.operators import prepare as pp
from triagekit.operators import usage as us
from triagekit.operators.dims import broadcast_known_small
from triagekit.operators.predictions import scored_runs
from triagekit.plans.common import SCORED_RUNS_SQL, Tables
from triagekit.plans.evaluation_jobs import REVIEW_DEPTH


def label_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per export month, each class's count and share among current tickets,
    to see when the class mix moves enough to redraw the balanced sample."""
    cur = pp.current_tickets(Tables(spark, root).tickets).select(
        F.date_format("exported_at", "yyyy-MM").alias("month"), "category_2")
    counts = cur.groupBy("month", "category_2").agg(F.count(F.lit(1)).alias("tickets"))
    # Month totals derive from the ticket table; adaptive execution broadcasts them when small.
    totals = counts.groupBy("month").agg(F.sum("tickets").alias("_month_total"))
    return counts.join(totals, "month").select(
        "month", "category_2", "tickets", percent("tickets", "_month_total").alias("share"))


LABEL_DRIFT_BY_MONTH_SQL = """
WITH cur AS (SELECT strftime(exported_at, '%Y-%m') AS month, category_2 FROM tickets
             QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1)
SELECT month, category_2, count(*)::BIGINT AS tickets,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM cur GROUP BY month, category_2
"""


def confusion_trend(spark: SparkSession, root: str) -> DataFrame:
    """For each of the top pooled mismatch pairs, its occurrence in every run,
    to see whether a prompt change fixed or created a confusion."""
    t = Tables(spark, root)
    per_run = ev.pair_totals(scored_runs(t.run_results, t.crosswalk, t.aliases), by=["run_id"])
    pooled = per_run.groupBy("truth", "prediction").agg(F.sum("n").alias("n"))
    top = ev.top_pairs(pooled, REVIEW_DEPTH).select("pair_rank", "pair", F.col("truth").alias("_t"),
                                                    F.col("prediction").alias("_p"))
    keyed = per_run.join(broadcast_known_small(top), (F.col("_t") == F.col("truth")) & (F.col("_p") == F.col("prediction")))
    return keyed.select("pair_rank", "pair", "run_id", F.col("n").alias("occurrence"))


CONFUSION_TREND_SQL = SCORED_RUNS_SQL + f""",
mm AS (SELECT gt_category_2 AS truth, prediction, count(*) AS occurrence FROM scored
       WHERE gt_category_2 IS NOT NULL AND prediction IS NOT NULL AND gt_category_2 <> prediction GROUP BY ALL),
top AS (SELECT (row_number() OVER (ORDER BY occurrence DESC, truth, prediction))::INTEGER AS pair_rank, truth, prediction
        FROM mm QUALIFY pair_rank <= {REVIEW_DEPTH})
SELECT top.pair_rank, top.truth || ' ; ' || top.prediction AS pair, s.run_id, count(*)::BIGINT AS occurrence
FROM scored s JOIN top ON s.gt_category_2 = top.truth AND s.prediction = top.prediction
GROUP BY top.pair_rank, pair, s.run_id
"""


def cost_per_correct_ticket(spark: SparkSession, root: str) -> DataFrame:
    """Per run: distinct logged tokens, matching run rows, and tokens spent per
    matching row, to compare prompt versions by the cost of a right answer."""
    t = Tables(spark, root)
    tokens = us.distinct_calls(t.model_calls).groupBy("run_id").agg(
        F.sum("total_tokens").alias("total_tokens"), F.count(F.lit(1)).alias("calls"))
    matches = scored_runs(t.run_results, t.crosswalk, t.aliases).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("match").alias("matches"))
    joined = matches.join(tokens, "run_id", "left")
    return joined.select(
        "run_id", "rows", "matches", "calls", "total_tokens",
        F.try_divide(F.col("total_tokens").cast("double"), F.col("matches")).alias("tokens_per_match"))


COST_PER_CORRECT_TICKET_SQL = SCORED_RUNS_SQL + """,
tk AS (SELECT run_id, sum(total_tokens)::BIGINT AS total_tokens, count(*)::BIGINT AS calls
       FROM (SELECT DISTINCT * FROM model_calls) GROUP BY run_id),
mt AS (SELECT run_id, count(*)::BIGINT AS rows, count(*) FILTER (WHERE match)::BIGINT AS matches FROM scored GROUP BY run_id)
SELECT mt.run_id, mt.rows, mt.matches, tk.calls, tk.total_tokens,
       CASE WHEN mt.matches > 0 THEN tk.total_tokens::DOUBLE / mt.matches END AS tokens_per_match
FROM mt LEFT JOIN tk ON tk.run_id = mt.run_id
"""


def accuracy_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Per run and ticket channel (chat, whatsapp, app, email; null when the
    ticket is unknown): rows, matches and accuracy, to see whether some
    transcript formats classify worse."""
    t = Tables(spark, root)
    channels = pp.current_tickets(t.tickets).select("ticket_id", "channel")
    scored = scored_runs(t.run_results, t.crosswalk, t.aliases).select("run_id", "ticket_id", "match")
    joined = scored.join(channels, "ticket_id", "left")
    agg = joined.groupBy("run_id", "channel").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("match").alias("matches"))
    return agg.select("run_id", "channel", "rows", "matches", percent("matches", "rows").alias("accuracy"))


ACCURACY_BY_CHANNEL_SQL = SCORED_RUNS_SQL + """,
ch AS (SELECT ticket_id, channel FROM tickets
       QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1)
SELECT s.run_id, ch.channel, count(*)::BIGINT AS rows, count(*) FILTER (WHERE s.match)::BIGINT AS matches,
       100.0::DOUBLE * count(*) FILTER (WHERE s.match) / count(*) AS accuracy
FROM scored s LEFT JOIN ch ON ch.ticket_id = s.ticket_id GROUP BY s.run_id, ch.channel
"""
