"""Scoring jobs: match flags, pair reports, accuracy, confusions and their rows.

All of them share one shape: scan ``run_results`` (only the columns used),
add the reporting prediction through two broadcast lookups, aggregate to the
small pair table, and derive the reports from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.functions.replies import confidence_band, confidence_of
from triagekit.functions.text import percent
from triagekit.operators import evaluation as ev
from triagekit.operators.predictions import (
    reply_of,
    scored_runs,
    with_alias,
    with_mapped,
)
from triagekit.operators.ranking import rank_large_groups, rank_rows
from triagekit.plans.common import SCORED_RUNS_SQL, Tables, sql_percent, sql_percent_text
from triagekit.session import new_run_dir
from triagekit.sources.csv_io import write_csv_quoted
from triagekit.sources.sinks import materialize, write_partitioned_by_rank, write_report_tables

DEFAULT_RUN = "r20260706_sum1_cls1"
COMPARE_RUN_B = "r20260720_sum3_cls2"
REVIEW_DEPTH = 50


def _scored(spark: SparkSession, root: str, runs: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    return scored_runs(t.run_results if runs is None else runs, t.crosswalk, t.aliases)


# ---------------------------------------------------------------- row level

def match_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each run row flagged correct when truth and prediction are equal and non-null."""
    return _scored(spark, root).select("run_id", "row_no", "match")


MATCH_FLAG_SQL = SCORED_RUNS_SQL + "SELECT run_id, row_no, match FROM scored"


def map_reporting_label(spark: SparkSession, root: str) -> DataFrame:
    """Each run row's reply translated through the crosswalk; unmapped replies pass through."""
    t = Tables(spark, root)
    df = with_mapped(t.run_results, t.crosswalk, reply_of(), out="level_2_category_2", flag="mapped")
    return df.select(
        "run_id", "row_no", reply_of().alias("reply"), "level_2_category_2",
        "mapped",
    )


MAP_REPORTING_LABEL_SQL = SCORED_RUNS_SQL + (
    "SELECT run_id, row_no, reply, mapped AS level_2_category_2, crosswalk_used AS mapped FROM scored"
)


def replace_label_alias(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk translation of each reply and the prediction after aliases."""
    t = Tables(spark, root)
    df = with_mapped(t.run_results, t.crosswalk, reply_of(), out="mapped")
    df = with_alias(df, t.aliases, "mapped", "prediction")
    return df.select("run_id", "row_no", "mapped", "prediction")


REPLACE_LABEL_ALIAS_SQL = SCORED_RUNS_SQL + "SELECT run_id, row_no, mapped, prediction FROM scored"


def filter_match_status(spark: SparkSession, root: str, mode: str = "mismatch") -> DataFrame:
    """The run rows that are correct (``match``) or wrong (``mismatch``)."""
    if mode not in ev.MATCH_MODES:
        raise ValueError(f"match status must be one of {ev.MATCH_MODES}, not {mode!r}")
    kept = ev.filter_match_status(_scored(spark, root), mode)
    return kept.select("run_id", "row_no", "ticket_id", "gt_category_2", "prediction")


FILTER_MATCH_STATUS_SQL = SCORED_RUNS_SQL + (
    "SELECT run_id, row_no, ticket_id, gt_category_2, prediction FROM scored WHERE NOT match"
)


# ---------------------------------------------------------------- pair reports

def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the match and mismatch pair reports with each pair's share."""
    totals = ev.pair_totals(_scored(spark, root), by=["run_id"])
    return ev.pair_report(totals, by=["run_id"], ranked=False)


_PAIRS_PER_RUN = """,
pc AS (
  SELECT run_id, CASE WHEN gt_category_2 = prediction THEN 'match' ELSE 'mismatch' END AS report,
         gt_category_2 AS truth, prediction, count(*) AS occurrence
  FROM scored WHERE gt_category_2 IS NOT NULL AND prediction IS NOT NULL
  GROUP BY ALL
)
"""

PAIR_COUNTS_SQL = SCORED_RUNS_SQL + _PAIRS_PER_RUN + """
SELECT run_id, report, truth, prediction, truth || ' ; ' || prediction AS pair,
       occurrence::BIGINT AS occurrence,
       100.0::DOUBLE * occurrence / sum(occurrence) OVER (PARTITION BY run_id, report) AS percentage
FROM pc
"""


def pair_counts_merged(spark: SparkSession, root: str) -> DataFrame:
    """Per-run pair counts summed over all runs, with pooled shares and ranks."""
    per_run = ev.pair_totals(_scored(spark, root), by=["run_id"])
    pooled = per_run.groupBy("truth", "prediction").agg(F.sum("n").alias("n"))
    pooled = materialize(pooled, f"{new_run_dir(spark, 'pair_counts_merged')}/pooled_totals")
    return ev.pair_report(pooled)


_POOLED_PAIRS = """
SELECT report, truth, prediction, truth || ' ; ' || prediction AS pair,
       sum(occurrence)::BIGINT AS occurrence,
       100.0::DOUBLE * sum(occurrence) / sum(sum(occurrence)) OVER (PARTITION BY report) AS percentage,
       (row_number() OVER (PARTITION BY report ORDER BY sum(occurrence) DESC, truth, prediction))::INTEGER AS pair_rank
FROM pc GROUP BY report, truth, prediction
"""

PAIR_COUNTS_MERGED_SQL = SCORED_RUNS_SQL + _PAIRS_PER_RUN + _POOLED_PAIRS


def evaluate_run(spark: SparkSession, root: str, run_id: str = DEFAULT_RUN) -> DataFrame:
    """Score one run: publish its accuracy table and its match and mismatch
    reports, and return the pair reports."""
    t = Tables(spark, root)
    runs = t.run_results.where(F.col("run_id") == run_id)
    out = new_run_dir(spark, "evaluate_run")
    totals = materialize(ev.pair_totals(_scored(spark, root, runs)), f"{out}/pair_totals")
    report = ev.pair_report(totals)
    paths = write_report_tables(
        out,
        accuracy=ev.accuracy_report(totals).select(
            "total_records", "total_matches", "total_mismatches", "match_text", "mismatch_text"
        ),
        match_report=report.where(F.col("report") == "match"),
        mismatch_report=report.where(F.col("report") == "mismatch"),
    )
    return spark.read.parquet(paths["match_report"]).unionByName(spark.read.parquet(paths["mismatch_report"]))


EVALUATE_RUN_SQL = SCORED_RUNS_SQL + _PAIRS_PER_RUN.replace(
    "FROM scored WHERE", f"FROM scored WHERE run_id = '{DEFAULT_RUN}' AND"
) + _POOLED_PAIRS


def evaluate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Score all runs pooled: publish pooled accuracy, the match and mismatch
    reports and a sanitized, fully quoted CSV export of every run row; return
    the pooled pair reports."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "evaluate_runs")
    totals = materialize(ev.pair_totals(_scored(spark, root)), f"{out}/pair_totals")
    report = ev.pair_report(totals)
    paths = write_report_tables(
        out,
        accuracy=ev.accuracy_report(totals),
        match_report=report.where(F.col("report") == "match"),
        mismatch_report=report.where(F.col("report") == "mismatch"),
    )
    write_csv_quoted(t.run_results, f"{out}/combined_csv", sanitize=True, null_value="")
    return spark.read.parquet(paths["match_report"]).unionByName(spark.read.parquet(paths["mismatch_report"]))


EVALUATE_RUNS_SQL = PAIR_COUNTS_MERGED_SQL


# ---------------------------------------------------------------- accuracy

def accuracy_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: totals, matches, mismatches, null rows and percentages."""
    return ev.accuracy_report(ev.pair_totals(_scored(spark, root), by=["run_id"]), by=["run_id"])


def _accuracy_sql(group: str) -> str:
    select_group = f"{group}, " if group else ""
    group_by = f"GROUP BY {group}" if group else ""
    return SCORED_RUNS_SQL + f""",
acc AS (
  SELECT {select_group}count(*) AS t, count(*) FILTER (WHERE match) AS m,
         count(*) FILTER (WHERE gt_category_2 IS NULL OR prediction IS NULL) AS z
  FROM scored {group_by}
)
SELECT {select_group}t::BIGINT AS total_records, m::BIGINT AS total_matches, (t - m)::BIGINT AS total_mismatches,
       z::BIGINT AS null_rows, {sql_percent('m', 't')} AS match_percentage,
       {sql_percent('t - m', 't')} AS mismatch_percentage,
       {sql_percent_text('m', 't')} AS match_text, {sql_percent_text('t - m', 't')} AS mismatch_text
FROM acc
"""


ACCURACY_SUMMARY_SQL = _accuracy_sql("run_id")


def accuracy_overall(spark: SparkSession, root: str) -> DataFrame:
    """One pooled accuracy over every run row (not a mean of per-run figures)."""
    return ev.accuracy_report(ev.pair_totals(_scored(spark, root)))


ACCURACY_OVERALL_SQL = _accuracy_sql("")


# ---------------------------------------------------------------- confusions

def top_confusions(spark: SparkSession, root: str, k: int = REVIEW_DEPTH) -> DataFrame:
    """The k most frequent mismatch pairs over all runs, ranked deterministically.

    The small pair aggregate is written once, so the run table is scanned once
    for both the share denominator and the list."""
    totals = materialize(ev.pair_totals(_scored(spark, root)), f"{new_run_dir(spark, 'top_confusions')}/pair_totals")
    return ev.top_confusions(totals, k)


_TOP_PAIRS = f""",
mm AS (
  SELECT gt_category_2 AS truth, prediction, count(*) AS occurrence
  FROM scored WHERE gt_category_2 IS NOT NULL AND prediction IS NOT NULL AND gt_category_2 <> prediction
  GROUP BY ALL
),
top AS (
  SELECT (row_number() OVER (ORDER BY occurrence DESC, truth, prediction))::INTEGER AS pair_rank,
         truth, prediction, truth || ' ; ' || prediction AS pair, occurrence::BIGINT AS occurrence,
         100.0::DOUBLE * occurrence / sum(occurrence) OVER () AS percentage
  FROM mm QUALIFY pair_rank <= {REVIEW_DEPTH}
)
"""

TOP_CONFUSIONS_SQL = SCORED_RUNS_SQL + _TOP_PAIRS + "SELECT * FROM top"


def pair_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Every run row of the top mismatch pairs, fetched in one pass."""
    scored = _scored(spark, root)
    top = ev.top_pairs(ev.pair_totals(scored), REVIEW_DEPTH)
    rows = ev.rows_of_pairs(scored, top)
    return rows.select("pair_rank", "run_id", "row_no", "ticket_id", "gt_category_2", "prediction")


PAIR_DRILLDOWN_SQL = SCORED_RUNS_SQL + _TOP_PAIRS + """
SELECT top.pair_rank, s.run_id, s.row_no, s.ticket_id, s.gt_category_2, s.prediction
FROM scored s JOIN top ON s.gt_category_2 = top.truth AND s.prediction = top.prediction
"""


def confusion_review(spark: SparkSession, root: str) -> DataFrame:
    """The run rows behind the top mismatch pairs, least confident first.

    Publishes the full mismatch pair table and one partition of rows per top
    pair. Ranking inside a pair is range-partitioned, so a pair holding most
    of the rows is still spread over many tasks; it moves keys and confidences
    only, and the summaries join the ranks as they are written.
    """
    scored = _scored(spark, root)
    out = new_run_dir(spark, "confusion_review")
    totals = materialize(ev.pair_totals(scored), f"{out}/pair_totals")
    ev.pair_report(totals).where(F.col("report") == "mismatch").write.parquet(f"{out}/mismatch_pairs")
    top = ev.top_pairs(totals, REVIEW_DEPTH)
    rows = ev.rows_of_pairs(scored, top).withColumns({
        "level_1_confidence": confidence_of("level_1_scored"), "level_2_confidence": confidence_of("level_2_scored")})
    ranks = rank_large_groups(
        rows.select("pair_rank", "run_id", "row_no", "level_1_confidence", "level_2_confidence"),
        ["pair_rank"],
        [F.col("level_2_confidence").asc_nulls_last(), F.col("level_1_confidence").asc_nulls_last(),
         F.col("run_id").asc(), F.col("row_no").asc()],
        out="row_rank",
    ).select("run_id", "row_no", F.col("row_rank").cast("int"))
    ranked = rows.dropDuplicates(["run_id", "row_no"]).join(ranks, ["run_id", "row_no"])
    cols = ["pair_rank", "pair", "row_rank", "run_id", "row_no", "ticket_id", "gt_category_1",
            "gt_department", "gt_category_2", "prediction", "summary", "level_1_confidence",
            "level_2_confidence"]
    path = f"{out}/pair_rows"
    write_partitioned_by_rank(ranked.select(*cols), path)
    return spark.read.parquet(path).select(*cols)


def sql_confidence(c: str) -> str:
    body = (
        f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    )
    fence = "'(?s)^```[A-Za-z0-9_+-]*[ \\t]*\\r?\\n?(.*?)\\s*```$'"
    unfenced = (
        f"CASE WHEN regexp_matches({body}, {fence}) THEN regexp_extract({body}, {fence}, 1) ELSE {body} END"
    )
    guarded = f"(CASE WHEN json_valid({unfenced}) THEN {unfenced} ELSE 'null' END)"
    raw = (
        f"CASE WHEN json_type({guarded}) = 'OBJECT' "
        f"THEN TRY_CAST(json_extract_string({guarded}, '$.confidence') AS DOUBLE) END"
    )
    return f"(SELECT CASE WHEN v BETWEEN 1 AND 100 THEN v END FROM (SELECT {raw} AS v))"


CONFUSION_REVIEW_SQL = SCORED_RUNS_SQL + _TOP_PAIRS + f""",
rows AS (
  SELECT top.pair_rank, top.pair, s.run_id, s.row_no, s.ticket_id, s.gt_category_1, s.gt_department,
         s.gt_category_2, s.prediction, s.summary,
         {sql_confidence('s.level_1_scored')} AS level_1_confidence,
         {sql_confidence('s.level_2_scored')} AS level_2_confidence
  FROM scored s JOIN top ON s.gt_category_2 = top.truth AND s.prediction = top.prediction
)
SELECT pair_rank, pair,
       (row_number() OVER (PARTITION BY pair_rank ORDER BY level_2_confidence ASC NULLS LAST,
            level_1_confidence ASC NULLS LAST, run_id, row_no))::INTEGER AS row_rank,
       run_id, row_no, ticket_id, gt_category_1, gt_department, gt_category_2, prediction, summary,
       level_1_confidence, level_2_confidence
FROM rows
"""


# ---------------------------------------------------------------- per class and calibration

def class_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class: tp, fp, fn, precision, recall and F1."""
    return ev.class_metrics(ev.pair_totals(_scored(spark, root), by=["run_id"]), by=["run_id"])


CLASS_PRECISION_RECALL_SQL = SCORED_RUNS_SQL + """,
contrib AS (
  SELECT run_id, gt_category_2 AS class, 1 AS tp, 0 AS fp, 0 AS fn FROM scored WHERE match
  UNION ALL
  SELECT run_id, prediction, 0, 1, 0 FROM scored WHERE prediction IS NOT NULL AND NOT match
  UNION ALL
  SELECT run_id, gt_category_2, 0, 0, 1 FROM scored WHERE gt_category_2 IS NOT NULL AND NOT match
),
agg AS (SELECT run_id, class, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn
        FROM contrib GROUP BY run_id, class),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
              CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall FROM agg)
SELECT run_id, class, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2.0::DOUBLE * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def accuracy_by_confidence_band(spark: SparkSession, root: str) -> DataFrame:
    """In scored runs, accuracy within each band of the stated level-2 confidence."""
    t = Tables(spark, root)
    scored = _scored(spark, root, t.run_results.where(F.col("level_2_scored").isNotNull()))
    conf = scored.withColumn("confidence", confidence_of("level_2_scored"))
    banded = conf.withColumn("band", F.coalesce(confidence_band("confidence"), F.lit("none")))
    agg = banded.groupBy("run_id", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("match").alias("matches"),
        F.avg("confidence").alias("mean_confidence"),
    )
    return agg.select("run_id", "band", "rows", "matches", percent("matches", "rows").alias("accuracy"),
                      "mean_confidence")


ACCURACY_BY_CONFIDENCE_BAND_SQL = SCORED_RUNS_SQL + f""",
conf AS (SELECT run_id, match, {sql_confidence('level_2_scored')} AS confidence
         FROM scored WHERE level_2_scored IS NOT NULL),
banded AS (
  SELECT *, CASE WHEN confidence IS NULL THEN 'none' WHEN confidence <= 20 THEN 'very low'
                 WHEN confidence <= 40 THEN 'low' WHEN confidence <= 60 THEN 'moderate'
                 WHEN confidence <= 80 THEN 'high' ELSE 'very high' END AS band
  FROM conf
)
SELECT run_id, band, count(*)::BIGINT AS rows, count(*) FILTER (WHERE match)::BIGINT AS matches,
       100.0::DOUBLE * count(*) FILTER (WHERE match) / count(*) AS accuracy, avg(confidence) AS mean_confidence
FROM banded GROUP BY run_id, band
"""


def compare_runs(spark: SparkSession, root: str, run_a: str = DEFAULT_RUN,
                 run_b: str = COMPARE_RUN_B) -> DataFrame:
    """Ticket by ticket, which tickets run B fixed, broke, or left right or wrong."""
    t = Tables(spark, root)
    runs = t.run_results.where(F.col("run_id").isin(run_a, run_b))
    scored = _scored(spark, root, runs)
    last = scored.groupBy("run_id", "ticket_id").agg(
        F.max_by(F.struct("prediction", "match"), "row_no").alias("last")
    )
    a = last.where(F.col("run_id") == run_a).select(
        "ticket_id", F.col("last.prediction").alias("prediction_a"), F.col("last.match").alias("match_a"))
    b = last.where(F.col("run_id") == run_b).select(
        "ticket_id", F.col("last.prediction").alias("prediction_b"), F.col("last.match").alias("match_b"))
    both = a.join(b, "ticket_id", "inner")
    change = (
        F.when(F.col("match_a") & F.col("match_b"), "both_right")
        .when(~F.col("match_a") & ~F.col("match_b"), "both_wrong")
        .when(~F.col("match_a") & F.col("match_b"), "fixed")
        .otherwise("broken")
    )
    return both.select("ticket_id", "prediction_a", "prediction_b", "match_a", "match_b", change.alias("change"))


COMPARE_RUNS_SQL = SCORED_RUNS_SQL + f""",
last AS (
  SELECT run_id, ticket_id, prediction, match FROM scored
  WHERE run_id IN ('{DEFAULT_RUN}', '{COMPARE_RUN_B}')
  QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1
)
SELECT a.ticket_id, a.prediction AS prediction_a, b.prediction AS prediction_b, a.match AS match_a,
       b.match AS match_b,
       CASE WHEN a.match AND b.match THEN 'both_right' WHEN NOT a.match AND NOT b.match THEN 'both_wrong'
            WHEN NOT a.match AND b.match THEN 'fixed' ELSE 'broken' END AS change
FROM last a JOIN last b ON a.ticket_id = b.ticket_id
WHERE a.run_id = '{DEFAULT_RUN}' AND b.run_id = '{COMPARE_RUN_B}'
"""


def approx_distinct_tickets(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per run and overall (run_id null): exact rows and an estimate of the
    distinct tickets, from mergeable HyperLogLog++ sketches (relative standard
    error ``rsd``)."""
    runs = Tables(spark, root).run_results
    agg = runs.rollup("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("ticket_id", rsd).alias("approx_tickets"),
    )
    return agg.select("run_id", "rows", "approx_tickets")


def pair_fix_rate(spark: SparkSession, root: str) -> DataFrame:
    """For each confusion pair, the share of its tickets that a later run
    classified right, best repaired pairs first."""
    scored = _scored(spark, root)
    last = scored.groupBy("run_id", "ticket_id").agg(
        F.max_by(F.struct(F.col("gt_category_2").alias("truth"), "prediction", "match"), "row_no").alias("last")
    ).select("run_id", "ticket_id", "last.*")
    wrong = last.where(~F.col("match") & F.col("truth").isNotNull() & F.col("prediction").isNotNull())
    shown = wrong.groupBy("ticket_id", "truth", "prediction").agg(F.min("run_id").alias("first_run"))
    # A ticket was retried, or right, after a run if its last such run is later.
    outcome = last.groupBy("ticket_id").agg(
        F.max("run_id").alias("last_run"), F.max(F.when(F.col("match"), F.col("run_id"))).alias("last_right_run"))
    judged = shown.join(outcome, "ticket_id")
    pairs = judged.groupBy("truth", "prediction").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("last_run") > F.col("first_run")).alias("retried"),
        F.count_if(F.col("last_right_run") > F.col("first_run")).alias("fixed"))
    rated = pairs.withColumn("fix_rate", percent("fixed", "tickets")).withColumn(
        "retried_fix_rate", percent("fixed", "retried"))
    ranked = rank_rows(rated, [], [F.desc("fix_rate"), F.desc("tickets"), F.asc("truth"), F.asc("prediction")], "fix_rank")
    return ranked.withColumn("fix_rank", F.col("fix_rank").cast("int"))


PAIR_FIX_RATE_SQL = SCORED_RUNS_SQL + f""",
last AS (
  SELECT run_id, ticket_id, gt_category_2 AS truth, prediction, match FROM scored
  QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1
),
shown AS (
  SELECT ticket_id, truth, prediction, min(run_id) AS first_run FROM last WHERE truth <> prediction GROUP BY ALL
),
judged AS (
  SELECT s.*, EXISTS (FROM last l WHERE l.ticket_id = s.ticket_id AND l.run_id > s.first_run) AS retried,
         EXISTS (FROM last l WHERE l.ticket_id = s.ticket_id AND l.run_id > s.first_run AND l.match) AS fixed
  FROM shown s
),
pairs AS (
  SELECT truth, prediction, count(*)::BIGINT AS tickets, count(*) FILTER (WHERE retried)::BIGINT AS retried,
         count(*) FILTER (WHERE fixed)::BIGINT AS fixed
  FROM judged GROUP BY truth, prediction
)
SELECT *, {sql_percent('fixed', 'tickets')} AS fix_rate, {sql_percent('fixed', 'retried')} AS retried_fix_rate,
       (row_number() OVER (ORDER BY {sql_percent('fixed', 'tickets')} DESC, tickets DESC, truth, prediction))::INTEGER
         AS fix_rank
FROM pairs
"""
