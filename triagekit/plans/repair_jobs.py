"""Completing run rows whose child label is missing, with no call for what is already there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triagekit.backends.base import BackendFactory
from triagekit.backends.offline import keyword_factory
from triagekit.functions.text import trim_space
from triagekit.operators import inference as inf
from triagekit.operators import prepare as pp
from triagekit.operators.taxonomy import children_by_parent
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir, reply_folder
from triagekit.sources.sinks import append_rows, materialize, merge_rows, read_merged

REPAIR_KEYS = ["run_id", "row_no"]
REPAIR_DDL = ("run_id STRING, row_no BIGINT, ticket_id BIGINT, level_1 STRING, level_2 STRING, level_2_category_2 STRING, "
              "calls INT, token_count BIGINT")


def incomplete_rows(runs: DataFrame, sheet: DataFrame) -> DataFrame:
    """The last row of each run and ticket, if it has a summary but no child label though its parent has children.

    Returns the keys, ``summary`` and ``known``: the parent that the row names,
    whatever its case and the space around it, or null if the parent call failed.
    Rows whose reply is no parent are complete as they are.
    """
    lacking = F.col("summary").isNotNull() & F.col("level_2").isNull()
    narrow = runs.select("run_id", "ticket_id", "row_no", "level_1", lacking.alias("_lacking"))
    last = pp.latest_per_key(narrow, ["run_id", "ticket_id"], [F.col("row_no").desc()]).where("_lacking")
    parents = children_by_parent(sheet).select("parent")
    exact, tidied = parents.select(F.col("parent").alias("_exact")), parents.select(F.col("parent").alias("_tidied"))
    due = last.join(exact, F.col("level_1") == F.col("_exact"), "left").join(
        tidied, F.upper(trim_space("level_1")) == F.col("_tidied"), "left")
    due = due.withColumn("known", F.coalesce("_exact", "_tidied")).where("level_1 IS NULL OR known IS NOT NULL")
    summaries = runs.where(lacking).select(*REPAIR_KEYS, "summary")
    return due.select(*REPAIR_KEYS, "ticket_id", "known").join(summaries, REPAIR_KEYS).dropDuplicates(REPAIR_KEYS)


def repair_runs(spark: SparkSession, root: str, factory: BackendFactory | None = None, store: str | None = None) -> DataFrame:
    """Complete run rows that lack a child label because a call failed or the parent was misspelt.

    Rows with a parent are asked for the child alone, the others for both, always
    on the stored summary. Repaired rows are merged into ``store`` (default: a new
    table), beside which all calls are logged. Rows that ``store`` holds complete
    are returned as they are; a row whose call fails again stays due.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "repair_runs")
    store = store or f"{out}/repaired"
    schema = StructType.fromDDL(REPAIR_DDL)
    due = materialize(incomplete_rows(t.run_results, t.taxonomy_sheet), f"{out}/due")
    finished = read_merged(spark, store, schema).where("level_2 IS NOT NULL").select(*REPAIR_KEYS)
    result, log = inf.cascade(
        due.join(finished, REPAIR_KEYS, "left_anti"), factory or keyword_factory(), inf.compile_menus(t.taxonomy_sheet),
        t.crosswalk, out, keys=REPAIR_KEYS, carry=["ticket_id"], known_parent="known",
        journal=reply_folder(spark, "repair_runs", root))
    append_rows(inf.number_calls(log, REPAIR_KEYS), f"{store}_calls")
    repaired = result.select(*REPAIR_KEYS, "ticket_id", "level_1", "level_2", "level_2_category_2",
                             F.col("calls").cast("int"), F.col("tokens").alias("token_count"))
    merged = merge_rows(materialize(repaired, f"{out}/new"), store, REPAIR_KEYS, _complete_first)
    return merged.join(due.select(*REPAIR_KEYS), REPAIR_KEYS, "left_semi")


def _complete_first(rows: DataFrame) -> DataFrame:
    """One row per key, a complete one if there is any."""
    return pp.latest_per_key(rows, REPAIR_KEYS, [F.col("level_2").isNotNull().desc(), F.col("level_1").isNotNull().desc(),
                                                 F.col("level_2")])
