"""Cost and latency jobs over the model-call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triagekit.operators import usage as us
from triagekit.plans.common import Tables


def call_log(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct call with its times, model and usage as one struct."""
    calls = us.distinct_calls(Tables(spark, root).model_calls)
    return calls.select("run_id", "ticket_id", "call_no", "stage", us.call_log_struct().alias("log"))


CALL_LOG_SQL = """
SELECT run_id, ticket_id, call_no, stage,
       {'time': {'created': created, 'received': received, 'duration': received - created}, 'model': model,
        'usage': {'prompt_tokens': prompt_tokens, 'completion_tokens': completion_tokens,
                  'total_tokens': total_tokens}} AS log
FROM (SELECT DISTINCT * FROM model_calls)
"""


def usage_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket and run: calls, first start, last receipt, duration, tokens, first model."""
    return us.usage_rollup(Tables(spark, root).model_calls)


USAGE_ROLLUP_SQL = """
SELECT run_id, ticket_id, count(*)::BIGINT AS calls, min(created) AS created, max(received) AS received,
       max(received) - min(created) AS duration, sum(prompt_tokens)::BIGINT AS prompt_tokens,
       sum(completion_tokens)::BIGINT AS completion_tokens, sum(total_tokens)::BIGINT AS total_tokens,
       arg_min(model, (call_no, created, model)) AS model
FROM (SELECT DISTINCT * FROM model_calls) GROUP BY run_id, ticket_id
"""


def token_usage_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run and stage: calls, failures, tickets and tokens."""
    return us.token_usage(Tables(spark, root).model_calls)


TOKEN_USAGE_BY_RUN_SQL = """
SELECT run_id, stage, count(*)::BIGINT AS calls, count(*) FILTER (WHERE total_tokens IS NULL)::BIGINT AS failed_calls,
       count(DISTINCT ticket_id)::BIGINT AS tickets, sum(prompt_tokens)::BIGINT AS prompt_tokens,
       sum(completion_tokens)::BIGINT AS completion_tokens, sum(total_tokens)::BIGINT AS total_tokens,
       sum(total_tokens)::DOUBLE / count(DISTINCT ticket_id) AS tokens_per_ticket
FROM (SELECT DISTINCT * FROM model_calls) GROUP BY run_id, stage
"""


def call_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency and token quantiles per run and stage."""
    return us.latency_quantiles(Tables(spark, root).model_calls)
