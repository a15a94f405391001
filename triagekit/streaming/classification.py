"""Tickets classified as their exports land.

Each micro-batch takes the tickets that have no complete answer yet, makes only
the calls they lack and writes its rows as one partition. Replies are journaled
by batch, so a batch that is replayed after a crash repeats no answered call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from triagekit.backends.base import BackendFactory
from triagekit.backends.offline import keyword_factory
from triagekit.backends.prompts import DEFAULT_PROMPTS, PromptPair
from triagekit.functions.text import is_blank
from triagekit.operators import inference as inf
from triagekit.operators.prepare import latest_per_key
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir
from triagekit.sources.sinks import path_exists
from triagekit.sources.tables import table_schema
from triagekit.streaming.changes import file_stream, read_current, table_files, write_batch

ANSWER_DDL = ("ticket_id BIGINT, summary STRING, level_1 STRING, level_2 STRING, level_2_category_2 STRING, "
              "token_count BIGINT")


def _answers(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    schema = StructType.fromDDL(ANSWER_DDL)
    if not path_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return read_current(spark, table_dir, ["ticket_id"], schema=schema, before=before).select(*schema.names)


def classify_batch(exports: DataFrame, batch_id: int, menus: inf.Menus, crosswalk: DataFrame, factory: BackendFactory,
                   table_dir: str, prompts: PromptPair = DEFAULT_PROMPTS) -> None:
    """Classify the tickets of ``exports(ticket_id, exported_at, text)`` that ``table_dir`` holds no complete answer for.

    A ticket whose earlier call failed is asked for what is missing; its stored
    summary and parent are kept. Answers and calls are written under the batch's id.
    """
    spark = exports.sparkSession
    usable = latest_per_key(exports.where(~is_blank("text")).select("ticket_id", "exported_at", "text"), ["ticket_id"],
                            [F.col("exported_at").desc(), F.col("text")])
    earlier = _answers(spark, table_dir, before=batch_id).select(
        "ticket_id", F.col("summary").alias("_summary"), F.col("level_1").alias("_level_1"),
        F.col("level_2").alias("_level_2"), F.col("token_count").alias("_tokens"))
    pending = usable.join(earlier, "ticket_id", "left").where("_level_2 IS NULL").withColumn(
        "_ask", F.when(F.col("_summary").isNull(), F.col("text")))
    work, replies = new_run_dir(spark, "stream_classify_tickets"), f"{table_dir}_replies/batch-{batch_id}"
    made = inf.summarize(pending, factory, work, prompt=prompts.summary, text="_ask",
                         carry=["_summary", "_level_1", "_tokens"], journal=f"{replies}/journal_summarize")
    rows = made.select(
        "ticket_id", F.coalesce("summary", "_summary").alias("summary"), "_level_1",
        (F.coalesce("_tokens", F.lit(0)) + F.coalesce("total_tokens", F.lit(0))).alias("_spent"))
    result, log = inf.cascade(rows, factory, menus, crosswalk, work, carry=["summary", "_spent"],
                              prompt=prompts.classifier, known_parent="_level_1", journal=replies)
    calls = inf.number_calls(inf.summary_call_log(made).unionByName(log))
    write_batch(calls, batch_id, f"{table_dir}_calls")
    answers = result.select("ticket_id", "summary", "level_1", "level_2", "level_2_category_2",
                            (F.col("_spent") + F.col("tokens")).alias("token_count"))
    write_batch(answers, batch_id, table_dir)


def start_ticket_classification(spark: SparkSession, source_dir: str, sheet: DataFrame, crosswalk: DataFrame,
                                factory: BackendFactory, table_dir: str, checkpoint: str, file_glob: str | None = None,
                                files_per_trigger: int | None = None, once: bool = True) -> StreamingQuery:
    """Classify every ticket once as its exports land, labelled or not; ``table_dir``
    holds the answers and ``table_dir`` + ``_calls`` the log of all calls."""
    menus = inf.compile_menus(sheet)
    exports = file_stream(spark, source_dir, table_schema("tickets"), file_glob, files_per_trigger)
    writer = exports.select("ticket_id", "exported_at", "text").writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: classify_batch(df, batch_id, menus, crosswalk, factory, table_dir))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def stream_classify_tickets(spark: SparkSession, root: str, factory: BackendFactory | None = None,
                            work_dir: str | None = None) -> DataFrame:
    """Classify every ticket with a transcript as its export lands, once however
    often it is exported. A ``work_dir`` used before goes on where it stopped."""
    t = Tables(spark, root)
    out = work_dir or new_run_dir(spark, "stream_classify_tickets")
    source, glob = table_files(spark, root, "tickets")
    start_ticket_classification(spark, source, t.taxonomy_sheet, t.crosswalk, factory or keyword_factory(),
                                f"{out}/answers", f"{out}/checkpoint", file_glob=glob).awaitTermination()
    return _answers(spark, f"{out}/answers")
