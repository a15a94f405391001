"""Continuous versions of run accuracy, usage rollup and ticket intake.

Each job runs with ``trigger(availableNow=True)``: it processes every file
present, records its progress in the checkpoint and stops; started again
with the same checkpoint it picks up only new files. The same code runs
continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triagekit.functions.text import is_blank
from triagekit.operators.predictions import scored_runs
from triagekit.operators.usage import distinct_calls, usage_rollup
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir
from triagekit.sources.tables import table_schema
from triagekit.streaming.changes import compact, file_stream, read_current, read_log, table_files, write_batch

INTAKE_COLUMNS = ["ticket_id", "exported_at", "text", "category_1", "category_2", "department"]


def _run(stream_df: DataFrame, sink, checkpoint: str, mode: str = "update", once: bool = True) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- run accuracy

def start_run_accuracy(spark: SparkSession, source_dir: str, crosswalk: DataFrame, aliases: DataFrame,
                       table_dir: str, checkpoint: str, file_glob: str | None = None,
                       files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep per-run totals of rows, matches and mismatches as run rows land.

    The running totals live in the state store (one row per run); each
    batch writes the runs it changed."""
    rows = file_stream(spark, source_dir, table_schema("run_results"), file_glob, files_per_trigger)
    scored = scored_runs(rows.select("run_id", "level_1", "level_2", "gt_category_2"), crosswalk, aliases)
    totals = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if("match").alias("total_matches"))
    totals = totals.withColumn("total_mismatches", F.col("total_records") - F.col("total_matches"))
    return _run(totals, lambda df, batch_id: write_batch(df, batch_id, table_dir), checkpoint, once=once)


def read_run_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_current(spark, table_dir, ["run_id"]).select(
        "run_id", "total_records", "total_matches", "total_mismatches")


def stream_run_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-run accuracy maintained by a stream over the run rows."""
    t = Tables(spark, root)
    out = new_run_dir(spark, "stream_run_accuracy")
    source, glob = table_files(spark, root, "run_results")
    q = start_run_accuracy(spark, source, t.crosswalk, t.aliases, f"{out}/totals", f"{out}/checkpoint",
                           file_glob=glob)
    q.awaitTermination()
    return read_run_accuracy(spark, f"{out}/totals")


# ---------------------------------------------------------------- usage rollup

def start_usage_rollup(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                       file_glob: str | None = None, files_per_trigger: int | None = None,
                       once: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Take in call logs as they land, for :func:`read_usage_rollup` to add up.

    The stream keeps no state: each batch writes its distinct calls, and repeats
    from other batches are dropped when the log is read, so a call counts however
    late it comes. With ``compact_every``, every n-th batch also writes a snapshot
    of the distinct calls so far."""
    schema = table_schema("model_calls")
    calls = file_stream(spark, source_dir, schema, file_glob, files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(distinct_calls(df), batch_id, table_dir)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(df.sparkSession, table_dir, schema.names)

    return _run(calls, sink, checkpoint, mode="append", once=once)


def read_usage_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """The usage of each ticket and run over all calls taken in so far."""
    calls = read_log(spark, table_dir, table_schema("model_calls"))
    return usage_rollup(calls).select(
        "run_id", "ticket_id", "calls", "created", "received", "duration", "total_tokens", "model")


def stream_usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket and run usage maintained by a stream over the call log."""
    out = new_run_dir(spark, "stream_usage_rollup")
    source, glob = table_files(spark, root, "model_calls")
    q = start_usage_rollup(spark, source, f"{out}/rollup", f"{out}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return read_usage_rollup(spark, f"{out}/rollup")


# ---------------------------------------------------------------- ticket intake

def start_ticket_intake(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                        file_glob: str | None = None, files_per_trigger: int | None = None,
                        once: bool = True, compact_every: int | None = None) -> StreamingQuery:
    """Take in ticket exports as they land. Each batch keeps its newest row
    per ticket; the current table resolves versions by ``exported_at``, so a
    late, older export never replaces a newer one. With ``compact_every``,
    every n-th batch also writes a snapshot of the current rows."""
    from triagekit.operators.prepare import current_tickets

    exports = file_stream(spark, source_dir, table_schema("tickets"), file_glob, files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(current_tickets(df).select(*INTAKE_COLUMNS), batch_id, table_dir)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(df.sparkSession, table_dir, ["ticket_id"], [F.col("exported_at").desc()])

    return _run(exports, sink, checkpoint, mode="append", once=once)


def read_intake(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(current, quarantine)``: winning rows that are usable, and the others."""
    cur = read_current(spark, table_dir, ["ticket_id"], [F.col("exported_at").desc()]).select(*INTAKE_COLUMNS)
    usable = ~is_blank("text") & F.col("category_2").isNotNull()
    return cur.where(usable), cur.where(~usable)


def stream_ticket_intake(spark: SparkSession, root: str) -> DataFrame:
    """The current usable version of every ticket, maintained by a stream."""
    out = new_run_dir(spark, "stream_ticket_intake")
    source, glob = table_files(spark, root, "tickets")
    q = start_ticket_intake(spark, source, f"{out}/tickets", f"{out}/checkpoint", file_glob=glob)
    q.awaitTermination()
    current, quarantine = read_intake(spark, f"{out}/tickets")
    quarantine.write.parquet(f"{out}/quarantine")
    return current


# ---------------------------------------------------------------- reference SQL

STREAM_RUN_ACCURACY_SQL = """
WITH cw AS (SELECT model_label, min(reporting_label) AS reporting_label FROM crosswalk GROUP BY model_label),
al AS (SELECT alias, min(label) AS label FROM aliases GROUP BY alias),
scored AS (
  SELECT r.run_id, coalesce(r.gt_category_2 = coalesce(al.label, coalesce(cw.reporting_label, coalesce(r.level_2, r.level_1))),
                            false) AS match
  FROM run_results r LEFT JOIN cw ON cw.model_label = coalesce(r.level_2, r.level_1)
  LEFT JOIN al ON al.alias = coalesce(cw.reporting_label, coalesce(r.level_2, r.level_1))
)
SELECT run_id, count(*)::BIGINT AS total_records, count(*) FILTER (WHERE match)::BIGINT AS total_matches,
       count(*) FILTER (WHERE NOT match)::BIGINT AS total_mismatches
FROM scored GROUP BY run_id
"""

STREAM_USAGE_ROLLUP_SQL = """
SELECT run_id, ticket_id, count(*)::BIGINT AS calls, min(created) AS created, max(received) AS received,
       max(received) - min(created) AS duration, sum(total_tokens)::BIGINT AS total_tokens,
       arg_min(model, (call_no, created, model)) AS model
FROM (SELECT DISTINCT * FROM model_calls) GROUP BY run_id, ticket_id
"""

STREAM_TICKET_INTAKE_SQL = """
SELECT ticket_id, exported_at, text, category_1, category_2, department
FROM (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1)
WHERE text IS NOT NULL AND regexp_matches(text, '[^\\s\\p{Z}\\x{0B}\\x{85}]') AND category_2 IS NOT NULL
"""
