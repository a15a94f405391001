"""Scoring jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from triagekit.plans import evaluation_jobs as jobs

CASES = [
    (jobs.match_flag, jobs.MATCH_FLAG_SQL),
    (jobs.map_reporting_label, jobs.MAP_REPORTING_LABEL_SQL),
    (jobs.replace_label_alias, jobs.REPLACE_LABEL_ALIAS_SQL),
    (jobs.filter_match_status, jobs.FILTER_MATCH_STATUS_SQL),
    (jobs.pair_counts, jobs.PAIR_COUNTS_SQL),
    (jobs.pair_counts_merged, jobs.PAIR_COUNTS_MERGED_SQL),
    (jobs.evaluate_run, jobs.EVALUATE_RUN_SQL),
    (jobs.evaluate_runs, jobs.EVALUATE_RUNS_SQL),
    (jobs.accuracy_summary, jobs.ACCURACY_SUMMARY_SQL),
    (jobs.accuracy_overall, jobs.ACCURACY_OVERALL_SQL),
    (jobs.top_confusions, jobs.TOP_CONFUSIONS_SQL),
    (jobs.pair_drilldown, jobs.PAIR_DRILLDOWN_SQL),
    (jobs.confusion_review, jobs.CONFUSION_REVIEW_SQL),
    (jobs.class_precision_recall, jobs.CLASS_PRECISION_RECALL_SQL),
    (jobs.accuracy_by_confidence_band, jobs.ACCURACY_BY_CONFIDENCE_BAND_SQL),
    (jobs.compare_runs, jobs.COMPARE_RUNS_SQL),
    (jobs.pair_fix_rate, jobs.PAIR_FIX_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, root), sql, root)
