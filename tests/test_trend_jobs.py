"""Trend jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from triagekit.plans import trend_jobs as jobs

CASES = [
    (jobs.label_drift_by_month, jobs.LABEL_DRIFT_BY_MONTH_SQL),
    (jobs.confusion_trend, jobs.CONFUSION_TREND_SQL),
    (jobs.cost_per_correct_ticket, jobs.COST_PER_CORRECT_TICKET_SQL),
    (jobs.accuracy_by_channel, jobs.ACCURACY_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, root), sql, root)
