"""Every runnable job by name, for the command line."""

from __future__ import annotations

from triagekit.plans import (
    briefing_jobs,
    confidence_jobs,
    digest_jobs,
    evaluation_jobs,
    inference_jobs,
    io_jobs,
    judging_jobs,
    label_jobs,
    learning_jobs,
    lookup_jobs,
    repair_jobs,
    review_jobs,
    taxonomy_jobs,
    text_jobs,
    ticket_jobs,
    trend_jobs,
    usage_jobs,
)
from triagekit.streaming import classification
from triagekit.streaming import jobs as streaming_jobs

_MODULES = (briefing_jobs, confidence_jobs, digest_jobs, evaluation_jobs, inference_jobs, io_jobs, judging_jobs, label_jobs,
            learning_jobs, lookup_jobs, repair_jobs, review_jobs, taxonomy_jobs, text_jobs, ticket_jobs, trend_jobs, usage_jobs, classification, streaming_jobs)

_HELPERS = {"run_classification", "failing_tickets", "resume_summaries", "finished_tickets", "score_predictions", "ingest_batch",
            "merge_tickets", "merge_reviews", "draw_balanced_sample", "lookup_entries", "publish_lookups", "load_lookups",
            "level1_menu_text", "render_prompt_sql", "start_run_accuracy", "read_run_accuracy",
            "start_usage_rollup", "read_usage_rollup", "start_ticket_intake", "read_intake"}


def jobs() -> dict:
    """Job name -> ``job(spark, root)`` for every public job function."""
    found = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if (callable(value) and not name.startswith("_") and name not in _HELPERS
                    and getattr(value, "__module__", None) == module.__name__
                    and value.__code__.co_varnames[:2] == ("spark", "root")):
                found[name] = value
    return dict(sorted(found.items()))
