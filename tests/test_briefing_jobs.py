"""Briefs by heading, and prompt versions scored on the same tickets."""

from __future__ import annotations

import re

import duckdb
import pytest

from triagekit.backends.offline import scripted_factory
from triagekit.plans import briefing_jobs as br

HEADINGS = list(br.BRIEF_HEADINGS.values())


def read_brief(summary):
    """The sections of a summary, read character by character."""
    marks = sorted((m.start(), m.end(), h) for h in HEADINGS for m in re.finditer(re.escape(h) + ":", summary, re.I)
                   if m.start() == 0 or summary[m.start() - 1].isspace())
    sections = {}
    for (_, start, heading), following in zip(marks, [*marks[1:], (len(summary), 0, "")]):
        sections.setdefault(heading, (start, following[0]))
    result = []
    for name, heading in br.BRIEF_HEADINGS.items():
        if heading not in sections:
            result.append(None)
            continue
        start, end = sections[heading]
        if name not in br.BRIEF_LISTS:
            result.append(summary[start:end].strip())
            continue
        hyphens = [i for i in range(start, end) if summary[i] == "-" and i > start and summary[i - 1].isspace()
                   and (summary[i - 1] in "\r\n" or (i + 1 < end and summary[i + 1].isspace()))]
        items = [summary[a + 1:b].strip() for a, b in zip(hyphens, [*hyphens[1:], end])]
        result.append([i for i in items if i])
    return result


def test_sections_and_items(spark):
    # Invented summaries.
    summaries = [
        "Primary Concern: a refund\nIdentified problem: card was charged twice - once too often\n"
        "Contributing Factors: some text\n- slow app\n-no receipt\n- \n - two-step login - old phone\nCustomer sentiment: angry",
        "primary concern: x PRIMARY CONCERN: y Potential Relevant Departments/Persons: - Finance - IT-Support -",
        "The Primary Concern:none-Identified Problem: hidden\n\n",
        "Contributing Factors:- glued - real\nResolution Offered:Primary Concern: none",
        "", "no headings - at all", None,
    ]
    rows = spark.createDataFrame(list(enumerate(summaries)), "id INT, summary STRING")
    got = rows.select("id", *br.brief_columns("summary", br.BRIEF_HEADINGS, br.BRIEF_LISTS)).collect()
    for r in got:
        assert list(r)[1:] == (read_brief(summaries[r.id]) if summaries[r.id] is not None else [None] * 6)
    first = next(r for r in got if r.id == 0)
    assert first.factors == ["slow app", "no receipt", "two-step login", "old phone"] and first.sentiment == "angry"


def test_a_summary_is_split_into_items_once(spark):
    rows = spark.createDataFrame([("Factors: - a - b Customer factors: - c",)], "summary STRING")
    items = br.brief_columns("summary", {"own": "Factors", "other": "Customer factors"}, ("own", "other"))
    got = rows.select(*items)
    assert tuple(got.first()) == (["a", "b"], ["c"])
    assert got._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2  # once for each list


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_briefs_follow_from_their_summaries(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = br.case_briefs(spark, root).collect()
    want = duckdb.sql(f"""SELECT ticket_id FROM (SELECT * FROM '{root}/tickets.parquet'
        QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1) WHERE text <> ''""").fetchall()
    assert sorted(r.ticket_id for r in got) == sorted(t for (t,) in want)
    assert all(list(r)[2:] == read_brief(r.summary) for r in got) and any(r.factors for r in got)
    assert all(len(r.summary.split()) <= 400 for r in got)


def test_every_version_sees_the_same_tickets(spark, sf0001):
    got = br.compare_prompts(spark, sf0001).collect()
    by_version = {}
    for r in got:
        by_version.setdefault(r.prompt_version, set()).add(r.ticket_id)
        assert r.match == (r.prediction is not None and r.prediction == r.gt_category_2) and r.token_count > 0
    assert list(sorted(by_version)) == ["sum-v1", "sum-v2", "sum-v3"]
    assert by_version["sum-v1"] == by_version["sum-v2"] == by_version["sum-v3"] and len(got) == 3 * len(by_version["sum-v1"])
    disputed = {t for (t,) in duckdb.sql(f"SELECT ticket_id FROM '{sf0001}/reviews.parquet' WHERE wrong_gt IS NOT NULL").fetchall()}
    assert by_version["sum-v1"] and not by_version["sum-v1"] & disputed


def test_failed_summaries_leave_later_replies_null(spark, sf0001):
    text = br.compare_prompts(spark, sf0001, {"sum-v1": br.COMPARED_PROMPTS["sum-v1"]}, scripted_factory({})).first()
    failing = duckdb.sql(f"SELECT text FROM '{sf0001}/tickets.parquet' WHERE ticket_id = {text.ticket_id}").fetchall()
    got = br.compare_prompts(spark, sf0001, {"sum-v1": br.COMPARED_PROMPTS["sum-v1"]},
                             scripted_factory({}, fail=tuple(t for (t,) in failing))).collect()
    row = next(r for r in got if r.ticket_id == text.ticket_id)
    assert (row.summary, row.level_1, row.level_2, row.prediction, row.match, row.token_count) == (None, None, None, None, False, 0)
