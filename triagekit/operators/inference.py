"""Model stages: summarize, classify, classify with a score, and the
two-level cascade, each writing its output once.

Every stage writes its replies (and therefore its call log) to a table under
a run folder and returns a reader for it, so no later branch can run the
calls a second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.backends.base import BackendFactory
from triagekit.backends.prompts import CLASSIFIER_PROMPT, SCORED_CLASSIFIER_PROMPT, SUMMARY_PROMPT
from triagekit.backends.stage import call_model
from triagekit.functions.replies import confidence_band, parse_scored_reply
from triagekit.functions.text import trim_space
from triagekit.operators import taxonomy as tx
from triagekit.operators.predictions import with_mapped
from triagekit.sources.sinks import materialize

SUMMARY_CAP = 400
LABEL_CAP = 100

CALL_LOG_COLUMNS = ["ticket_id", "call_no", "stage", "model", "created", "received", "prompt_tokens",
                    "completion_tokens", "total_tokens", "error"]


@dataclass(frozen=True)
class Menus:
    """The compiled menus a cascade needs: the parent menu text and labels,
    and one child menu per parent (a small table)."""

    level1_text: str
    level1_options: list[str]
    level2: DataFrame


def compile_menus(sheet: DataFrame) -> Menus:
    row = tx.level1_menu(sheet).first()
    return Menus(row.menu or "", list(row.options or []), tx.level2_menus(sheet))


def summarize(tickets: DataFrame, factory: BackendFactory, out_dir: str, prompt: str = SUMMARY_PROMPT,
              cap: int = SUMMARY_CAP, keys=("ticket_id",), text: str = "text", carry=(), journal: str | None = None) -> DataFrame:
    """One summary call per row; failed calls give a null summary and an error.

    A ``journal`` that outlives the run lets a restarted one reuse its replies.
    """
    replies = call_model(
        tickets, factory, keys=list(keys), system=prompt, user=text, max_tokens=cap,
        carry=list(carry), journal=journal or f"{out_dir}/journal_summarize",
    )
    return materialize(replies.withColumnRenamed("reply", "summary"), f"{out_dir}/summaries")


def classify(rows: DataFrame, factory: BackendFactory, menus: Menus, out_dir: str, keys=("ticket_id",),
             user: str = "summary", prompt: str = CLASSIFIER_PROMPT, name: str = "classify") -> DataFrame:
    """One level-1 call per row with the parent menu; replies kept verbatim."""
    system = prompt.replace("{context}", menus.level1_text)
    replies = call_model(
        rows, factory, keys=list(keys), system=system, user=user, max_tokens=LABEL_CAP,
        options=menus.level1_options, journal=f"{out_dir}/journal_{name}",
    )
    return materialize(replies.withColumnRenamed("reply", "label"), f"{out_dir}/{name}")


def scored_columns(reply: str = "reply"):
    parsed = parse_scored_reply(reply)
    return [parsed.getField("category").alias("category"), parsed.getField("confidence").alias("confidence"),
            confidence_band(parsed.getField("confidence")).alias("band")]


def classify_scored(rows: DataFrame, factory: BackendFactory, menus: Menus, out_dir: str, keys=("ticket_id",),
                    user: str = "summary") -> DataFrame:
    """A level-1 call whose JSON reply carries a category and a confidence."""
    out = classify(rows, factory, menus, out_dir, keys, user, SCORED_CLASSIFIER_PROMPT, "classify_scored")
    return out.withColumnRenamed("label", "reply")


def cascade(rows: DataFrame, factory: BackendFactory, menus: Menus, crosswalk: DataFrame, out_dir: str,
            keys=("ticket_id",), user: str = "summary", carry=(), prompt: str = CLASSIFIER_PROMPT,
            tidy_replies: bool = False, known_parent: str | None = None,
            journal: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parent first, then a child from that parent's menu, then the crosswalk.

    A level-1 reply equal to a parent gets a second call with its child menu
    (even an empty one); any other reply stands for level 2. Both calls see
    ``user`` (the summary). Returns the cascade rows (keys, ``level_1``,
    ``level_2``, ``level_2_category_2``, ``calls``, ``tokens`` and the
    ``carry`` columns) and the call log of both stages. Rows whose ``user``
    text is null (a failed summary) make no call. ``tidy_replies`` trims
    replies and puts them in upper case before they are looked up; otherwise
    they are taken as they came. Rows whose column ``known_parent`` names a parent
    are asked for the child alone. A ``journal`` that outlives the run lets a
    restarted one reuse its replies.
    """
    carry = [c for c in carry if c not in keys]
    keys, journal = list(keys), journal or out_dir
    known = F.col(known_parent) if known_parent else F.lit(None).cast("string")

    def label(reply):
        return F.upper(trim_space(reply)) if tidy_replies else F.col(reply)

    kept = list(dict.fromkeys([user, *carry]))
    first = call_model(
        rows.withColumns({"_known": known, "_open": known.isNull()}), factory,
        keys=keys, system=prompt.replace("{context}", menus.level1_text), user=user, max_tokens=LABEL_CAP,
        options=menus.level1_options, carry=["_known", *kept], due="_open", journal=f"{journal}/journal_level_1",
    )
    first = materialize(first.select(
        *keys, *kept, F.coalesce("_known", label("reply")).alias("level_1"), F.col("called").alias("called_1"),
        F.col("model").alias("model_1"), F.col("created").alias("created_1"), F.col("received").alias("received_1"),
        F.col("prompt_tokens").alias("prompt_1"), F.col("completion_tokens").alias("completion_1"),
        F.col("total_tokens").alias("total_1"), F.col("error").alias("error_1")), f"{out_dir}/level_1")
    stage1_cols = ["level_1", "called_1", "model_1", "created_1", "received_1", "prompt_1", "completion_1",
                   "total_1", "error_1"]
    second = call_model(
        first, factory, keys=keys, system=prompt, user=user, max_tokens=LABEL_CAP, menus=menus.level2,
        menu_of="level_1", carry=stage1_cols + carry,
        journal=f"{journal}/journal_level_2",
    )
    joined = materialize(second, f"{out_dir}/level_2")
    effective = F.when(F.col("called"), label("reply")).otherwise(F.col("level_1"))
    result = with_mapped(joined.withColumn("level_2", effective), crosswalk, F.col("level_2"),
                         out="level_2_category_2")
    calls = F.col("called_1").cast("int") + F.col("called").cast("int")
    tokens = F.coalesce("total_1", F.lit(0)) + F.coalesce("total_tokens", F.lit(0))
    cascade_rows = result.select(*keys, *carry, "level_1", "level_2", "level_2_category_2", calls.alias("calls"),
                                 tokens.cast("long").alias("tokens"))
    log1 = joined.where("called_1").select(
        *keys, F.lit("level_1").alias("stage"), F.col("model_1").alias("model"), F.col("created_1").alias("created"),
        F.col("received_1").alias("received"), F.col("prompt_1").alias("prompt_tokens"),
        F.col("completion_1").alias("completion_tokens"), F.col("total_1").alias("total_tokens"),
        F.col("error_1").alias("error"))
    log2 = joined.where("called").select(
        *keys, F.lit("level_2").alias("stage"), "model", "created", "received", "prompt_tokens",
        "completion_tokens", "total_tokens", "error")
    return cascade_rows, log1.unionByName(log2)


def summary_call_log(summaries: DataFrame, keys=("ticket_id",)) -> DataFrame:
    return summaries.where("called").select(
        *keys, F.lit("summarize").alias("stage"), "model", "created", "received", "prompt_tokens",
        "completion_tokens", "total_tokens", "error")


def number_calls(log: DataFrame, keys=("ticket_id",)) -> DataFrame:
    """Number each key's calls 1, 2, 3 in stage order."""
    from pyspark.sql import Window

    order = F.when(F.col("stage") == "summarize", 0).when(F.col("stage") == "level_1", 1).otherwise(2)
    return log.withColumn("call_no", F.row_number().over(Window.partitionBy(*keys).orderBy(order)).cast("int"))
