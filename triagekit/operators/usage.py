"""Model-call accounting: call logs, per-ticket rollups and cost per stage.

Call logs are appended by retried and restarted runs, so identical rows are
counted once. All rollups are hash aggregations with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_calls(calls: DataFrame) -> DataFrame:
    """The call log with identical repeated rows kept once."""
    return calls.dropDuplicates()


def duration(received: str = "received", created: str = "created") -> Column:
    """Whole seconds from request to reply; null when no reply arrived.
    Negative values from clock skew are kept."""
    return F.col(received) - F.col(created)


def call_log_struct() -> Column:
    """One structured log value per call: times, model and token usage."""
    return F.struct(
        F.struct("created", "received", duration().alias("duration")).alias("time"),
        F.col("model"),
        F.struct("prompt_tokens", "completion_tokens", "total_tokens").alias("usage"),
    )


def usage_rollup(calls: DataFrame, keys=("run_id", "ticket_id")) -> DataFrame:
    """Per key: calls, first start, last receipt, their difference, token sums
    and the model of the first call (smallest call_no, then created, then model)."""
    agg = distinct_calls(calls).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("created").alias("created"),
        F.max("received").alias("received"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
        F.min(F.struct("call_no", "created", "model")).alias("_first"),
    )
    return agg.select(
        *keys, "calls", "created", "received", (F.col("received") - F.col("created")).alias("duration"),
        "prompt_tokens", "completion_tokens", "total_tokens", F.col("_first.model").alias("model"),
    )


def token_usage(calls: DataFrame) -> DataFrame:
    """Per run and stage: calls, failed calls, tickets, token sums and tokens per ticket."""
    agg = distinct_calls(calls).groupBy("run_id", "stage").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("total_tokens").isNull()).alias("failed_calls"),
        F.count_distinct("ticket_id").alias("tickets"),
        F.sum("prompt_tokens").alias("prompt_tokens"),
        F.sum("completion_tokens").alias("completion_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
    )
    return agg.withColumn("tokens_per_ticket", F.try_divide(F.col("total_tokens").cast("double"), F.col("tickets")))


def latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of call duration and of total tokens per run
    and stage, with exact counts. Each quantile is a value of its group whose
    rank is within ``n / accuracy`` of the exact rank."""
    measures = F.explode(F.array(
        F.struct(F.lit("duration").alias("measure"), duration().alias("value")),
        F.struct(F.lit("tokens").alias("measure"), F.col("total_tokens").alias("value")),
    ))
    values = distinct_calls(calls).select("run_id", "stage", measures.alias("m")).select(
        "run_id", "stage", "m.measure", "m.value").where(F.col("value").isNotNull())
    agg = values.groupBy("run_id", "stage", "measure").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return agg.select("run_id", "stage", "measure", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))
