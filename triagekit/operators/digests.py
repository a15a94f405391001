"""One report for each group of texts, however many there are, by model calls of bounded size.

First calls read the texts, later ones merge what earlier ones found, until one
report is left for each group. Which call reads which text depends on the texts
alone, so a restarted run makes the same calls and finds their replies in the journal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.backends.base import BackendFactory
from triagekit.backends.stage import call_model, ship_package
from triagekit.functions.text import is_blank
from triagekit.sources.sinks import materialize

MOST_CHARACTERS = 20_000
REPORT_CAP = 400
GAP = "\n\n"

# Texts are dealt to calls in lots of about so many full calls, each in one task.
_LOT_CALLS = 64

LOG_FIELDS = ["stage", "model", "created", "received", "prompt_tokens", "completion_tokens", "total_tokens", "error"]


def deal_to_calls(texts: DataFrame, group: str, most: int) -> DataFrame:
    """Deal ``texts(<group>, item, text)`` out to calls of at most ``most`` characters, none for two groups.

    Returns one row per text, or per piece of one that is too long for a call, with
    ``piece`` and ``call`` added. Groups with few texts are dealt by one task, so two
    texts that fit into one call never get two; large ones are spread by a hash.
    """
    last = F.greatest(F.lit(0), F.floor((F.length("text") - 1) / most)).cast("int")
    pieces = texts.select(group, "item", "text", F.explode(F.sequence(F.lit(0), last)).alias("piece")).withColumn(
        "text", F.substring("text", F.col("piece") * most + 1, F.lit(most)))
    lots = texts.groupBy(F.col(group).alias("_group")).agg(
        (F.floor(F.sum(F.length("text") + len(GAP)) / (most * _LOT_CALLS)) + 1).alias("_lots"))
    spread = pieces.join(lots, F.col(group) == F.col("_group")).withColumn(
        "call", F.pmod(F.xxhash64("item", "piece"), F.col("_lots")).cast("string"))
    ship_package(texts.sparkSession)

    def number(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["item", "piece"], ignore_index=True)
        lot["call"] = [f"{name}-{n}" for name, n in zip(lot["call"], _call_numbers(lot["text"].str.len(), most))]
        return lot

    columns = spread.select(group, "item", "piece", "text", "call")
    return columns.groupBy(group, "call").applyInPandas(number, columns.schema)


def _call_numbers(lengths: pd.Series, most: int) -> Iterator[int]:
    """The call of each text in turn: a new one begins where the next text does not fit."""
    number, used = 0, -len(GAP)
    for length in lengths:
        if used + len(GAP) + length > most:
            number, used = number + 1, -len(GAP)
        used += len(GAP) + length
        yield number


def context_menus(contexts: DataFrame, group: str) -> DataFrame:
    """``contexts(<group>, context)`` in the form in which ``call_model`` takes what a prompt says about a row."""
    free = F.lit(None).cast("array<string>")
    return contexts.select(F.col(group).alias("parent"), F.col("context").alias("menu"), free.alias("options"))


def digest_groups(texts: DataFrame, group: str, factory: BackendFactory, out_dir: str, read: str, merge: str,
                  contexts: DataFrame | None = None, most: int = MOST_CHARACTERS,
                  journal: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Condense ``texts(<group>, item, text)`` into one report per group.

    ``read`` is the prompt of the calls that see the texts, ``merge`` that of the later
    ones. ``contexts(<group>, context)`` fills ``{context}`` in both; it has a row for
    every group, and few enough groups for a broadcast. ``item`` is a string that names
    the text within its group. Texts and reports together take at most ``most``
    characters of a call.

    Returns ``(<group>, calls, digest)`` and the log of all calls. The digest is null
    if a call failed, gave a blank reply or one too long to merge. What each first
    call read is written to ``round_0/read`` in ``out_dir``.
    """
    menus = None if contexts is None else context_menus(contexts, group)
    waiting, ended, logs = texts.select(group, "item", "text"), [], []
    while not logs or not waiting.isEmpty():
        stage = f"round_{len(logs)}"
        dealt = materialize(deal_to_calls(waiting, group, most), f"{out_dir}/{stage}/read")
        parts = F.array_sort(F.collect_list(F.struct("item", "piece", "text")))
        requests = dealt.groupBy(group, "call").agg(F.array_join(parts["text"], GAP).alias("_texts"))
        replies = materialize(call_model(
            requests, factory, keys=[group, "call"], system=merge if logs else read, user="_texts", max_tokens=REPORT_CAP,
            menus=menus, menu_of=None if menus is None else group, journal=f"{journal or out_dir}/journal_{stage}",
        ), f"{out_dir}/{stage}/replies")
        logs.append(replies.where("called").withColumn("stage", F.lit(stage)).select(group, "call", *LOG_FIELDS))
        unusable = is_blank("reply") | ((F.length("reply") > (most - len(GAP)) // 2) & (F.col("_calls") > 1))
        counted = replies.join(replies.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_calls")),
                               F.col(group) == F.col("_group")).withColumn("_unusable", unusable)
        state = materialize(counted.groupBy(group).agg(
            F.max("_unusable").alias("failed"), F.max("_calls").alias("calls"), F.max("reply").alias("reply")), f"{out_dir}/{stage}/state")
        ended.append(state.where("failed OR calls = 1").select(group, F.when(~F.col("failed"), F.col("reply")).alias("digest")))
        waiting = replies.join(state.where("NOT failed AND calls > 1").select(group), group, "left_semi").select(
            group, F.col("call").alias("item"), F.col("reply").alias("text"))
    log = reduce(DataFrame.unionByName, logs)
    calls = log.groupBy(group).agg(F.count("*").alias("calls"))
    return calls.join(reduce(DataFrame.unionByName, ended), group).select(group, "calls", "digest"), log
