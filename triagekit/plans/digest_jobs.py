"""Reports that a model writes from all chats of a class or behind a confusion."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.backends import prompts as pr
from triagekit.backends.base import BackendFactory
from triagekit.backends.offline import keyword_factory
from triagekit.backends.stage import call_model
from triagekit.functions.text import is_blank, normalize_label, trim_space
from triagekit.operators import evaluation as ev
from triagekit.operators import prepare as pp
from triagekit.operators.digests import LOG_FIELDS, MOST_CHARACTERS, context_menus, digest_groups
from triagekit.operators.inference import LABEL_CAP
from triagekit.operators.predictions import crosswalk_lookup, scored_runs
from triagekit.plans.common import Tables
from triagekit.plans.evaluation_jobs import REVIEW_DEPTH
from triagekit.session import new_run_dir
from triagekit.sources.sinks import materialize, write_run_version


def class_digests(spark: SparkSession, root: str, factory: BackendFactory | None = None, most: int = MOST_CHARACTERS,
                  journal: str | None = None) -> DataFrame:
    """Report for each class why customers got in touch, from the latest summary of every one of its tickets.

    No call reads more than ``most`` characters. The log of all calls and the list of
    tickets that each first call read are published. Give the same ``journal`` again
    to resume a stopped run.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "class_digests")
    classes = pp.current_tickets(t.tickets.select("ticket_id", "exported_at", "category_2")).where("category_2 IS NOT NULL")
    told = t.run_results.where(~is_blank("summary")).select("ticket_id", "run_id", "row_no", "summary")
    last = pp.latest_per_key(told, ["ticket_id"], [F.col("run_id").desc(), F.col("row_no").desc()])
    texts = materialize(last.join(classes, "ticket_id").select(
        "category_2", F.col("ticket_id").cast("string").alias("item"), F.col("summary").alias("text")), f"{out}/summaries")
    digests, log = digest_groups(texts, "category_2", factory or keyword_factory(), out, pr.CAUSES_PROMPT, pr.MERGE_CAUSES_PROMPT,
                                 most=most, journal=journal)
    log.write.parquet(f"{out}/call_log")
    sizes = texts.groupBy("category_2").agg(F.count("*").alias("tickets"), F.sum(F.length("text")).alias("characters"))
    return sizes.join(digests, "category_2").select("category_2", "tickets", "characters", "calls", "digest")


def confusion_contexts(described: DataFrame, pairs: DataFrame) -> DataFrame:
    """What a prompt says about each confused label: its descriptions and those of the labels it is confused with.

    ``described(label, reporting, description)`` has a row per description, ``pairs(label,
    other)`` the reporting labels on the other side of each label's confusions.
    """
    lines = described.groupBy("label", "reporting").agg(
        F.concat_ws(": ", "label", F.array_join(F.array_sort(F.collect_set("description")), " / ")).alias("line"))
    others = pairs.join(lines.select(F.col("reporting").alias("other"), "line"), "other").groupBy("label").agg(
        F.array_join(F.array_sort(F.collect_set("line")), "\n").alias("others"))
    return lines.join(pairs, "label", "left_semi").join(others, "label", "left").select(
        "label", F.concat(F.lit("Label: "), "line", F.lit("\nConfused with:\n"), F.coalesce("others", F.lit("-"))).alias("context"))


def refine_taxonomy(spark: SparkSession, root: str, factory: BackendFactory | None = None, store: str | None = None,
                    most: int = MOST_CHARACTERS, journal: str | None = None) -> DataFrame:
    """Rewrite the descriptions of labels that the classifier confuses and return the revised label sheet.

    The model reads the summaries of all run rows behind the top confusions of a
    label. The sheet is stored in ``store`` (default: a new table) as a new
    ``version``, which later runs can read; all calls are logged beside it.
    ``mistakes`` counts the run rows behind a label's confusions. Give the same
    ``journal`` again to resume a stopped run.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "refine_taxonomy")
    factory, store = factory or keyword_factory(), store or f"{out}/sheets"
    scored = scored_runs(t.run_results.select("run_id", "row_no", "gt_category_2", "level_1", "level_2", "summary"),
                         t.crosswalk, t.aliases)
    top = materialize(ev.top_pairs(ev.pair_totals(scored), REVIEW_DEPTH), f"{out}/pairs")
    sheet = t.taxonomy_sheet.withColumn("label", normalize_label("level_2"))
    labels = sheet.select("label", F.col("level_2_description").alias("description")).join(
        crosswalk_lookup(t.crosswalk).select(F.col("_cw_key").alias("label"), F.col("_cw_value").alias("reporting")), "label")
    sides = top.select("pair_rank", "occurrence", F.explode(F.array(
        F.struct(F.col("truth").alias("reporting"), F.col("prediction").alias("other")),
        F.struct(F.col("prediction").alias("reporting"), F.col("truth").alias("other")))).alias("side")).select(
        "pair_rank", "occurrence", "side.*")
    pairs = materialize(labels.select("label", "reporting").distinct().join(sides, "reporting"), f"{out}/label_pairs")
    described = labels.where("description IS NOT NULL")
    contexts = materialize(confusion_contexts(described, pairs.select("label", "other")), f"{out}/contexts")

    rows = ev.rows_of_pairs(scored.where("summary IS NOT NULL"), top)
    texts = rows.join(pairs.join(contexts, "label", "left_semi").select("pair_rank", "label"), "pair_rank").select(
        "label", F.concat_ws(":", "run_id", "row_no").alias("item"), F.col("summary").alias("text"))
    notes, log = digest_groups(texts, "label", factory, out, pr.CONFUSED_PROMPT, pr.MERGE_CONFUSED_PROMPT, contexts, most, journal)
    # Without any summary, the descriptions so far are all there is to go by.
    known = F.when(F.col("calls").isNull(), F.col("context")).when(F.length("digest") <= most, F.col("digest"))
    written = materialize(call_model(
        contexts.join(notes, "label", "left").withColumn("_notes", known), factory, keys=["label"], system=pr.DESCRIBE_PROMPT, user="_notes", max_tokens=LABEL_CAP,
        menus=context_menus(contexts, "label"), menu_of="label", journal=f"{journal or out}/journal_describe"), f"{out}/descriptions")
    log.unionByName(written.where("called").select("label", F.lit("describe").alias("call"), F.lit("describe").alias("stage"),
                                                   *LOG_FIELDS[1:])).write.parquet(f"{out}/call_log")

    renewed = written.where(~is_blank("reply")).select("label", trim_space("reply").alias("_new"))
    mistakes = pairs.groupBy("label").agg(F.sum("occurrence").alias("mistakes"))
    revised = sheet.join(renewed, "label", "left").join(mistakes, "label", "left").select(
        "row_no", "level_1", "level_1_description", "level_2",
        F.when(F.col("level_2_description").isNotNull(), F.coalesce("_new", "level_2_description")).alias("level_2_description"),
        F.coalesce("mistakes", F.lit(0)).alias("mistakes"))
    revised = materialize(revised, f"{out}/revised")
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    write_run_version(revised.drop("mistakes").withColumn("version", F.lit(version)), store, "version")
    return revised
