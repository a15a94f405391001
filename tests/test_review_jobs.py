"""Reviewers' marks, agreeing runs and tidied replies, against SQL and by hand."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_sql
from triagekit.plans import review_jobs as rv


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["label_review_queue", "corrected_accuracy", "resolve_replies"])
def test_jobs_match_sql(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    assert_matches_sql(getattr(rv, name)(spark, root), getattr(rv, f"{name.upper()}_SQL"), root)


def test_majority_needs_two_runs_and_more_than_half(spark):
    votes = {1: "aab", 2: "ab", 3: "a", 4: "aabb", 5: "aa-", 6: "aabc"}
    rows = [(f"r{i}", ticket, None if v == "-" else v) for ticket, named in votes.items() for i, v in enumerate(named)]
    got = rv.majority_votes(spark.createDataFrame(rows, "run_id STRING, ticket_id BIGINT, prediction STRING")).collect()
    assert {r.ticket_id: (r.suggested, r.votes, r.voting_runs) for r in got} == {1: ("a", 2, 3), 5: ("a", 2, 2)}
