"""Inference jobs: summarize, classify, the cascade, reruns and resumes.

Every job takes a backend factory; the default is the offline keyword
backend, so the jobs run anywhere and their Spark cost can be measured
without model latency. A remote model plugs in through the same interface.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triagekit.backends.base import BackendFactory
from triagekit.backends.offline import keyword_factory
from triagekit.backends.prompts import DEFAULT_PROMPTS, PROMPT_VERSIONS, PromptPair
from triagekit.functions.text import percent
from triagekit.operators import evaluation as ev
from triagekit.operators import inference as inf
from triagekit.operators import prepare as pp
from triagekit.operators.lookups import with_business_parent
from triagekit.operators.predictions import match_expr, scored_runs, with_alias
from triagekit.operators.ranking import rank_large_groups
from triagekit.plans.common import Tables
from triagekit.plans.ticket_jobs import draw_balanced_sample
from triagekit.session import new_run_dir, reply_folder
from triagekit.sources.csv_io import hadoop_fs
from triagekit.sources.sinks import append_rows, materialize, path_exists, write_predictions, write_report_tables

DEFAULT_MODEL = "chat-small"
RERUN_PROMPT_VERSION = "sum-v3"
FAILED_RUN = "r20260706_sum1_cls1"
RESUME_OFFSET = 1077

PREDICTION_COLUMNS = ["ticket_id", "gt_category_1", "gt_category_2", "gt_department", "text", "summary", "level_1",
                      "level_2", "level_2_category_2", "token_count"]


def _factory(factory: BackendFactory | None, model: str = DEFAULT_MODEL, reply_format: str = "label"):
    return factory or keyword_factory(model, reply_format)


def _latest_summaries(t: Tables) -> DataFrame:
    return pp.latest_summaries(t.summaries, ["ticket_id", "prompt_version"])


def summarize(spark: SparkSession, root: str, factory: BackendFactory | None = None) -> DataFrame:
    """One summary per current ticket with a transcript; publishes the call log."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "summarize")
    done = inf.summarize(pp.attach_text(t.tickets, pp.transcribed_keys(t.tickets)), _factory(factory), out)
    inf.number_calls(inf.summary_call_log(done)).write.parquet(f"{out}/call_log")
    return done.select("ticket_id", "summary", "model", "prompt_tokens", "completion_tokens", "total_tokens", "error")


def classify(spark: SparkSession, root: str, factory: BackendFactory | None = None) -> DataFrame:
    """A level-1 label for each latest stored summary per ticket and prompt version."""
    t = Tables(spark, root)
    menus = inf.compile_menus(t.taxonomy_sheet)
    rows = _latest_summaries(t).select("ticket_id", "prompt_version", "summary")
    out = inf.classify(rows, _factory(factory), menus, new_run_dir(spark, "classify"),
                       keys=("ticket_id", "prompt_version"))
    on_menu = F.coalesce(F.col("label").isin(*menus.level1_options), F.lit(False)) if menus.level1_options \
        else F.lit(False)
    return out.select("ticket_id", "prompt_version", "label", on_menu.alias("on_menu"),
                      F.col("total_tokens").alias("tokens"))


def classify_scored(spark: SparkSession, root: str, factory: BackendFactory | None = None) -> DataFrame:
    """A level-1 label with a stated confidence, replied as JSON, per stored summary."""
    t = Tables(spark, root)
    menus = inf.compile_menus(t.taxonomy_sheet)
    rows = _latest_summaries(t).select("ticket_id", "prompt_version", "summary")
    out = inf.classify_scored(rows, _factory(factory, reply_format="json"), menus,
                              new_run_dir(spark, "classify_scored"), keys=("ticket_id", "prompt_version"))
    return out.select("ticket_id", "prompt_version", "reply", *inf.scored_columns("reply"))


def classify_cascade(spark: SparkSession, root: str, factory: BackendFactory | None = None) -> DataFrame:
    """Parent, child and reporting label for each latest stored summary."""
    t = Tables(spark, root)
    menus = inf.compile_menus(t.taxonomy_sheet)
    rows = _latest_summaries(t).select("ticket_id", "prompt_version", "summary")
    out = new_run_dir(spark, "classify_cascade")
    result, log = inf.cascade(rows, _factory(factory), menus, t.crosswalk, out, keys=("ticket_id", "prompt_version"))
    log.write.parquet(f"{out}/call_log")
    return result.select("ticket_id", "prompt_version", "level_1", "level_2", "level_2_category_2",
                         F.col("calls").cast("int"), "tokens")


def run_classification(spark: SparkSession, sample: DataFrame, sheet: DataFrame, crosswalk: DataFrame,
                       aliases: DataFrame, factory: BackendFactory, out: str) -> tuple[DataFrame, DataFrame]:
    """Summarize and classify sampled tickets; write predictions, the
    mismatching rows and the call log once. At most three calls per ticket."""
    tickets = sample.select(
        "ticket_id", "text", F.col("category_1").alias("gt_category_1"),
        F.col("category_2").alias("gt_category_2"), F.col("department").alias("gt_department"))
    gt = ["gt_category_1", "gt_category_2", "gt_department", "text"]
    summaries = inf.summarize(tickets, factory, out, carry=gt)
    menus = inf.compile_menus(sheet)
    rows = summaries.select("ticket_id", *gt, "summary", F.col("total_tokens").alias("summary_tokens"))
    result, log = inf.cascade(rows, factory, menus, crosswalk, out, carry=[*gt, "summary", "summary_tokens"])
    predictions = result.select(
        *PREDICTION_COLUMNS[:-1],
        (F.coalesce("summary_tokens", F.lit(0)) + F.col("tokens")).cast("long").alias("token_count"))
    written, _ = write_predictions(predictions, out, aliases)
    calls = inf.number_calls(inf.summary_call_log(summaries).unionByName(log))
    calls.write.parquet(f"{out}/call_log")
    return written, spark.read.parquet(f"{out}/call_log")


def classify_tickets(spark: SparkSession, root: str, factory: BackendFactory | None = None) -> DataFrame:
    """Draw the balanced sample, summarize and classify it, and count tokens."""
    t = Tables(spark, root)
    sample = draw_balanced_sample(t.tickets, t.crosswalk)
    out = new_run_dir(spark, "classify_tickets")
    sample = sample.select("ticket_id", "text", "category_1", "category_2", "department")
    sample.write.parquet(f"{out}/sample")
    predictions, _ = run_classification(spark, spark.read.parquet(f"{out}/sample"), t.taxonomy_sheet, t.crosswalk,
                                        t.aliases, _factory(factory), out)
    return predictions


def retest_trusted(spark: SparkSession, root: str, prompt_version: str = RERUN_PROMPT_VERSION,
                   factory: BackendFactory | None = None) -> DataFrame:
    """Classify stored summaries again, leaving out disputed tickets; tokens
    count only the classification calls."""
    t = Tables(spark, root)
    summaries = pp.latest_summaries(t.summaries.where(F.col("prompt_version") == prompt_version), ["ticket_id"])
    trusted = summaries.join(pp.disputed_tickets(t.reviews), "ticket_id", "left_anti")
    gt = pp.current_tickets(t.tickets).select(
        "ticket_id", F.col("category_1").alias("gt_category_1"), F.col("category_2").alias("gt_category_2"),
        F.col("department").alias("gt_department"))
    rows = trusted.select("ticket_id", "summary").join(gt, "ticket_id", "left")
    out = new_run_dir(spark, "retest_trusted")
    carry = ["gt_category_1", "gt_category_2", "gt_department", "summary"]
    result, log = inf.cascade(rows, _factory(factory), inf.compile_menus(t.taxonomy_sheet), t.crosswalk, out,
                              carry=carry, prompt=PROMPT_VERSIONS.get(prompt_version, DEFAULT_PROMPTS).classifier)
    predictions = result.select("ticket_id", *carry[:3], "summary", "level_1", "level_2", "level_2_category_2",
                                F.col("tokens").alias("token_count"))
    written, _ = write_predictions(predictions, out, t.aliases)
    inf.number_calls(log).write.parquet(f"{out}/call_log")
    return written


def failing_tickets(runs: DataFrame, crosswalk: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct tickets with a wrong row in the given run rows, with the
    labels of their last row."""
    scored = scored_runs(runs, crosswalk, aliases)
    failed = scored.where(~F.col("match")).select("ticket_id").distinct()
    last = pp.latest_per_key(runs, ["ticket_id"], [F.col("row_no").desc()]).select(
        "ticket_id", "gt_category_1", "gt_department", "gt_category_2")
    return failed.join(last, "ticket_id")


def resummarize_failures(spark: SparkSession, root: str, run_id: str = FAILED_RUN,
                         prompt_version: str = RERUN_PROMPT_VERSION, model: str = DEFAULT_MODEL,
                         factory: BackendFactory | None = None, summary_table: str | None = None) -> DataFrame:
    """Summarize again, with a new prompt, the transcripts of a run's wrongly
    classified tickets that have no summary yet for this prompt and model;
    append the new rows to the summary table."""
    t = Tables(spark, root)
    failing = failing_tickets(t.run_results.where(F.col("run_id") == run_id), t.crosswalk, t.aliases)
    gt = ["gt_category_1", "gt_department", "gt_category_2"]
    out = new_run_dir(spark, "resummarize_failures")
    done = resume_summaries(spark, failing, t.tickets, t.summaries, _factory(factory, model), prompt_version, model,
                            summary_table or f"{out}/summary_table", out, carry=[*gt, "text"], empty=True)
    return done.select("ticket_id", *gt, "text", "summary", F.col("total_tokens").alias("token_count"))


def finished_tickets(summaries: DataFrame, prompt_version: str, model: str) -> DataFrame:
    """Tickets with a summary by this prompt version and model."""
    return summaries.where((F.col("prompt_version") == prompt_version) & (F.col("model") == model)
                           & F.col("summary").isNotNull()).select("ticket_id")


def _journal_of(spark: SparkSession, store: str, prompt_version: str, model: str) -> str:
    """The journal of the next append to ``store``, beside it. A run that stopped
    before appending left the store as it was, so its restart gets the same one."""
    _, fs, folder = hadoop_fs(spark, store)
    parts = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return f"{store}_replies/{prompt_version}/{model}/after-{sum(p.startswith('part-') for p in parts)}-files"


def resume_summaries(spark: SparkSession, targets: DataFrame, tickets: DataFrame, summaries: DataFrame,
                     factory: BackendFactory, prompt_version: str, model: str, store: str, run_dir: str,
                     prompts: PromptPair | None = None, carry: Sequence[str] = (), empty: bool = False,
                     journal: str | None = None) -> DataFrame:
    """Summarize those ``targets`` (ticket ids) that have no summary yet in
    ``summaries`` or ``store``, and append the new rows to ``store``.

    Pending tickets are settled on ids before any transcript moves. A run that
    stopped midway reuses the replies it received; running again after success
    adds nothing. Failed calls are appended with a null summary and stay
    unfinished. ``carry`` names columns of ``targets``, or ``text``, to return;
    with ``empty``, tickets whose transcript is an empty text are summarized too.
    ``journal`` is where replies are kept, by default beside ``store``.
    """
    done_before = finished_tickets(summaries, prompt_version, model)
    if path_exists(spark, store):
        done_before = done_before.unionByName(finished_tickets(spark.read.parquet(store), prompt_version, model))
    pending = materialize(
        targets.join(pp.transcribed_keys(tickets, empty), "ticket_id").join(done_before, "ticket_id", "left_anti"),
        f"{run_dir}/pending")
    prompt = (prompts or PROMPT_VERSIONS[prompt_version]).summary
    done = inf.summarize(pp.attach_text(tickets, pending), factory, run_dir, prompt=prompt, carry=carry,
                         journal=journal or _journal_of(spark, store, prompt_version, model))
    new = done.select("ticket_id", *carry, F.lit(prompt_version).alias("prompt_version"), F.lit(model).alias("model"),
                      "summary", "prompt_tokens", "completion_tokens", "total_tokens", "error")
    append_rows(new.drop(*carry).withColumn("written_at", F.localtimestamp()), store)
    return new


def incremental_inference(spark: SparkSession, root: str, prompt_version: str = RERUN_PROMPT_VERSION,
                          model: str = DEFAULT_MODEL, factory: BackendFactory | None = None,
                          store: str | None = None) -> DataFrame:
    """Restart a stopped summarization run: summarize only tickets not yet
    finished for this prompt version and model, and append them to ``store``.

    Without a store the rows go to a new table, and replies are kept where the
    next run over the same tables finds them.
    """
    t = Tables(spark, root)
    run_dir = new_run_dir(spark, "incremental_inference")
    kept = None if store else f"{reply_folder(spark, 'incremental_inference', root)}/{prompt_version}/{model}"
    new = resume_summaries(spark, t.tickets.select("ticket_id").distinct(), t.tickets, t.summaries,
                           _factory(factory, model), prompt_version, model, store or f"{run_dir}/summary_table", run_dir,
                           journal=kept)
    return new.select("ticket_id", "prompt_version", "model", "summary", "total_tokens")


def resume_from_offset(spark: SparkSession, root: str, run_id: str = FAILED_RUN, offset: int = RESUME_OFFSET) -> DataFrame:
    """The rows of a run after the first ``offset`` summarized rows in stored order."""
    runs = Tables(spark, root).run_results.where((F.col("run_id") == run_id) & F.col("summary").isNotNull())
    ranked = rank_large_groups(runs.select("run_id", "row_no", "ticket_id"), ["run_id"], [F.col("row_no").asc()],
                               out="position")
    return ranked.where(F.col("position") > offset).select("run_id", "row_no", "ticket_id", "position")


RESUME_FROM_OFFSET_SQL = f"""
SELECT run_id, row_no, ticket_id, position FROM (
  SELECT run_id, row_no, ticket_id, row_number() OVER (ORDER BY row_no) AS position
  FROM run_results WHERE run_id = '{FAILED_RUN}' AND summary IS NOT NULL
) WHERE position > {RESUME_OFFSET}
"""


def score_predictions(predictions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Prediction rows with aliases applied and the match flag."""
    df = with_alias(predictions, aliases, "level_2_category_2", "prediction")
    return df.withColumn("match", match_expr("gt_category_2", "prediction"))


def classify_and_score(spark: SparkSession, root: str, factory: BackendFactory | None = None) -> DataFrame:
    """Draw the balanced sample, classify it, then score and review the run:
    publishes accuracy, pair reports, the top confusions with their rows and
    the enriched predictions; returns the pair reports."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "classify_and_score")
    sample = draw_balanced_sample(t.tickets, t.crosswalk)
    sample.select("ticket_id", "text", "category_1", "category_2", "department").write.parquet(f"{out}/sample")
    predictions, _ = run_classification(spark, spark.read.parquet(f"{out}/sample"), t.taxonomy_sheet, t.crosswalk,
                                        t.aliases, _factory(factory), out)
    scored = score_predictions(predictions, t.aliases)
    totals = ev.pair_totals(scored)
    totals.write.parquet(f"{out}/pair_totals")
    totals = spark.read.parquet(f"{out}/pair_totals")
    report = ev.pair_report(totals)
    top = ev.top_confusions(totals)
    paths = write_report_tables(
        out, accuracy=ev.accuracy_report(totals), pair_report=report, top_confusions=top,
        review_rows=ev.rows_of_pairs(scored, top),
        enriched=with_business_parent(scored, t.business_tree),
    )
    return spark.read.parquet(paths["pair_report"])


def prompt_iteration_rounds(spark: SparkSession, root: str, run_id: str = FAILED_RUN,
                            prompts: Mapping[str, PromptPair] = PROMPT_VERSIONS, model: str = DEFAULT_MODEL,
                            factory: BackendFactory | None = None) -> DataFrame:
    """Resummarize and retest the remaining failures round after round until
    accuracy stops improving or the prompts run out.

    Each round takes the run's still-wrong, undisputed tickets, reuses a
    stored summary for the round's prompt version where one exists, makes
    (and appends) the missing ones, and classifies them again through the
    cascade. Returns one row per round with the accuracy over the run's
    tickets after that round (round 0 is the run as recorded).
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "prompt_iteration_rounds")
    store = f"{out}/summary_table"
    factory = _factory(factory, model)
    runs = t.run_results.where(F.col("run_id") == run_id)
    last = pp.latest_per_key(scored_runs(runs, t.crosswalk, t.aliases), ["ticket_id"], [F.col("row_no").desc()])
    current = last.select("ticket_id", "gt_category_1", "gt_category_2", "gt_department", "prediction", "match")
    current.write.parquet(f"{out}/round_0")
    current = spark.read.parquet(f"{out}/round_0")
    disputed = pp.disputed_tickets(t.reviews)
    menus = inf.compile_menus(t.taxonomy_sheet)

    def accuracy(df):
        row = df.agg(F.count(F.lit(1)).alias("n"), F.count_if("match").alias("m")).first()
        return int(row.n), int(row.m)

    n, m = accuracy(current)
    rounds = [(0, None, 0, 0, n, m)]
    for r, (version, pair) in enumerate(prompts.items(), start=1):
        round_dir = f"{out}/round_{r}_work"
        failing = current.where(~F.col("match")).join(disputed, "ticket_id", "left_anti").select("ticket_id")
        stored = pp.latest_summaries(t.summaries.where(F.col("prompt_version") == version), ["ticket_id"])
        reused = failing.join(stored.select("ticket_id", "summary"), "ticket_id")
        missing = failing.join(stored, "ticket_id", "left_anti")
        made = resume_summaries(spark, missing, t.tickets, t.summaries, factory, version, model, store, round_dir, pair)
        fresh = made.where(F.col("summary").isNotNull()).select("ticket_id", "summary")
        round_summaries = reused.withColumn("_reused", F.lit(True)).unionByName(
            fresh.withColumn("_reused", F.lit(False)))
        result, _ = inf.cascade(round_summaries, factory, menus, t.crosswalk, round_dir, carry=["_reused"],
                                prompt=pair.classifier)
        retested = with_alias(result, t.aliases, "level_2_category_2", "new_prediction").select(
            "ticket_id", "new_prediction")
        merged = current.join(retested, "ticket_id", "left").withColumn(
            "prediction", F.coalesce("new_prediction", "prediction")).drop("new_prediction")
        merged = merged.withColumn("match", match_expr("gt_category_2", "prediction"))
        merged.write.parquet(f"{out}/round_{r}")
        merged = spark.read.parquet(f"{out}/round_{r}")
        used = result.agg(F.count_if("_reused").alias("reused"), F.count_if(~F.col("_reused")).alias("made")).first()
        reused_n, made_n = int(used.reused), int(used.made)
        n_r, m_r = accuracy(merged)
        rounds.append((r, version, reused_n, made_n, n_r, m_r))
        if m_r <= m:
            break
        current, m = merged, m_r
    result = spark.createDataFrame(
        rounds, "round INT, prompt_version STRING, reused_summaries BIGINT, new_summaries BIGINT, tickets BIGINT, "
                "matches BIGINT")
    return result.withColumn("accuracy", percent("matches", "tickets")).withColumn(
        "improved", F.col("matches") > F.lag("matches").over(Window.orderBy("round")))
