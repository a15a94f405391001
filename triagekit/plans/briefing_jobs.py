"""Summaries in other formats: briefs by heading, and prompt versions compared on the same tickets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.backends.base import BackendFactory
from triagekit.backends.offline import keyword_factory
from triagekit.backends.prompts import COMPARED_PROMPTS, PromptPair, sections_prompt
from triagekit.functions.replies import section_items, section_text
from triagekit.functions.text import is_blank, percent
from triagekit.operators import inference as inf
from triagekit.operators import prepare as pp
from triagekit.operators.predictions import match_expr, with_alias
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir
from triagekit.sources.sinks import materialize

# The column of each section of a brief; the sections in BRIEF_LISTS hold items.
BRIEF_HEADINGS = {
    "concern": "Primary Concern", "problem": "Identified Problem", "factors": "Contributing Factors",
    "sentiment": "Customer sentiment", "resolution": "Resolution Offered",
    "departments": "Potential Relevant Departments/Persons",
}
BRIEF_LISTS = ("factors", "departments")


def brief_columns(summary: str, headings: Mapping[str, str], lists: tuple[str, ...] = ()) -> list[F.Column]:
    """One column for each heading, named by its key; those in ``lists`` are lists of items."""
    every = list(headings.values())
    return [(section_items if name in lists else section_text)(summary, heading, every).alias(name)
            for name, heading in headings.items()]


def case_briefs(spark: SparkSession, root: str, headings: Mapping[str, str] = BRIEF_HEADINGS,
                lists: tuple[str, ...] = BRIEF_LISTS, factory: BackendFactory | None = None) -> DataFrame:
    """Summarize each ticket under the given headings and return every section as a column; publishes the call log."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "case_briefs")
    names = tuple(headings.values())
    done = inf.summarize(pp.attach_text(t.tickets, pp.transcribed_keys(t.tickets)), factory or keyword_factory(headings=names),
                         out, prompt=sections_prompt(names, [headings[name] for name in lists]))
    inf.number_calls(inf.summary_call_log(done)).write.parquet(f"{out}/call_log")
    return done.select("ticket_id", "summary", *brief_columns("summary", headings, lists))


def compare_prompts(spark: SparkSession, root: str, prompts: Mapping[str, PromptPair] = COMPARED_PROMPTS,
                    factory: BackendFactory | None = None) -> DataFrame:
    """Summarize and classify the same labelled tickets with several prompt versions and score each row.

    Tickets are those a balanced sample may draw, without disputed ones. Accuracy
    and tokens per version and the log of all calls are published beside the rows.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "compare_prompts")
    factory, menus = factory or keyword_factory(), inf.compile_menus(t.taxonomy_sheet)
    keys = pp.eligible_keys(t.tickets, t.crosswalk).join(pp.disputed_tickets(t.reviews), "ticket_id", "left_anti")
    tickets = materialize(pp.attach_text(t.tickets, keys).where(~is_blank("text")).select("ticket_id", "category_2", "text"),
                          f"{out}/tickets")
    rows, logs = [], []
    for version, pair in prompts.items():
        made = inf.summarize(tickets, factory, f"{out}/{version}", prompt=pair.summary, carry=["category_2"])
        summaries = made.select("ticket_id", "category_2", "summary", F.coalesce("total_tokens", F.lit(0)).alias("_spent"))
        result, log = inf.cascade(summaries, factory, menus, t.crosswalk, f"{out}/{version}",
                                  carry=["category_2", "summary", "_spent"], prompt=pair.classifier)
        rows.append(result.withColumn("prompt_version", F.lit(version)))
        logs.append(inf.number_calls(inf.summary_call_log(made).unionByName(log)).withColumn("prompt_version", F.lit(version)))
    reduce(DataFrame.unionByName, logs).write.parquet(f"{out}/call_log")
    scored = with_alias(reduce(DataFrame.unionByName, rows), t.aliases, "level_2_category_2", "prediction").select(
        "ticket_id", "prompt_version", F.col("category_2").alias("gt_category_2"), "summary", "level_1", "level_2", "prediction",
        match_expr("category_2", "prediction").alias("match"), (F.col("_spent") + F.col("tokens")).alias("token_count"))
    scored = materialize(scored, f"{out}/rows")
    scored.groupBy("prompt_version").agg(
        F.count("*").alias("tickets"), F.count_if("match").alias("matches"), F.sum("token_count").alias("tokens"),
    ).withColumn("accuracy", percent("matches", "tickets")).write.parquet(f"{out}/by_version")
    return scored
