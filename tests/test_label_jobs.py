"""Labels for reporting and expected accuracy, against SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from triagekit.plans import label_jobs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["final_labels", "expected_accuracy"])
def test_jobs_match_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    assert_matches_sql(getattr(label_jobs, name)(spark, root), getattr(label_jobs, f"{name.upper()}_SQL"), root)


def test_every_source_occurs(spark, sf001):
    sources = {r.source for r in label_jobs.final_labels(spark, sf001).select("source").distinct().collect()}
    assert sources == {"review", "human", "model", "none"}
