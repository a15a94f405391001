"""Laws of the model jobs, checked against plain-Python readings of the tables.

Model replies are open, so these tests fix what does not depend on them:
row sets, call counts, routing, translation, token sums and exclusions. The
keyword backend is deterministic, so its choices are recomputed here too.
"""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from triagekit.operators import taxonomy as tx
from triagekit.plans import evaluation_jobs, inference_jobs

WORD = re.compile(r"[^\W_]+", re.UNICODE)


def _q(root, sql):
    con = duckdb.connect()
    for name in ("tickets", "summaries", "reviews", "run_results", "crosswalk", "aliases", "taxonomy_sheet"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _keyword_choice(text, options):
    words = {w.lower() for w in WORD.findall(text or "")}
    best, hits = "UNKNOWN", 0
    for o in options:
        h = sum(1 for w in WORD.findall(o.lower()) if w in words)
        if h > hits:
            best, hits = o, h
    return best


def _latest_summaries(root):
    return {(t, p): s for t, p, s in _q(root, """
        SELECT ticket_id, prompt_version, summary FROM summaries WHERE summary IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticket_id, prompt_version ORDER BY written_at DESC, summary DESC) = 1""")}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, tables):
    root = request.getfixturevalue(tables)
    exact = dict(_q(root, "SELECT run_id, count(DISTINCT ticket_id) FROM run_results GROUP BY run_id"))
    exact[None] = _q(root, "SELECT count(DISTINCT ticket_id) FROM run_results")[0][0]
    rows = dict(_q(root, "SELECT run_id, count(*) FROM run_results GROUP BY run_id"))
    got = evaluation_jobs.approx_distinct_tickets(spark, root).collect()
    assert {r.run_id for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_tickets - exact[r.run_id]) <= 0.05 * exact[r.run_id]
        if r.run_id is not None:
            assert r.rows == rows[r.run_id]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_summarize_laws(spark, request, tables):
    root = request.getfixturevalue(tables)
    want = {t for (t,) in _q(root, """
        SELECT ticket_id FROM tickets
        QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1
        AND text IS NOT NULL AND text <> ''""")}
    got = inference_jobs.summarize(spark, root).collect()
    assert [r.ticket_id for r in got if r.ticket_id in want] and {r.ticket_id for r in got} == want
    assert len(got) == len(want)
    for r in got:
        assert r.completion_tokens <= 400 and r.total_tokens == r.prompt_tokens + r.completion_tokens


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_cascade_routing_and_translation(spark, request, tables):
    root = request.getfixturevalue(tables)
    sheet = spark.read.parquet(f"{root}/taxonomy_sheet.parquet")
    parents = {r.parent: list(r.options) for r in tx.level2_menus(sheet).collect()}
    crosswalk = dict(_q(root, "SELECT model_label, reporting_label FROM crosswalk"))
    summaries = _latest_summaries(root)
    got = inference_jobs.classify_cascade(spark, root).collect()
    assert {(r.ticket_id, r.prompt_version) for r in got} == set(summaries)
    for r in got:
        if r.level_1 in parents:
            assert r.calls == 2
            assert r.level_2 == _keyword_choice(summaries[(r.ticket_id, r.prompt_version)], parents[r.level_1])
        else:
            assert r.calls == 1 and r.level_2 == r.level_1
        assert r.level_2_category_2 == crosswalk.get(r.level_2, r.level_2)
        assert r.tokens > 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_retest_leaves_out_disputed_tickets(spark, request, tables):
    root = request.getfixturevalue(tables)
    disputed = {t for (t,) in _q(root, "SELECT DISTINCT ticket_id FROM reviews WHERE wrong_gt IS NOT NULL")}
    with_summary = {t for (t,) in _q(root, """
        SELECT DISTINCT ticket_id FROM summaries WHERE prompt_version = 'sum-v3' AND summary IS NOT NULL""")}
    got = inference_jobs.retest_trusted(spark, root).collect()
    ids = [r.ticket_id for r in got]
    assert len(ids) == len(set(ids)) and set(ids) == with_summary - disputed


def test_resummarize_skips_finished_and_keeps_failures(spark, sf001):
    got = inference_jobs.resummarize_failures(spark, sf001).collect()
    finished = {t for (t,) in _q(sf001, """
        SELECT DISTINCT ticket_id FROM summaries
        WHERE prompt_version = 'sum-v3' AND model = 'chat-small' AND summary IS NOT NULL""")}
    failing = {r.ticket_id for r in evaluation_jobs.filter_match_status(spark, sf001).collect()
               if r.run_id == inference_jobs.FAILED_RUN}
    ids = [r.ticket_id for r in got]
    assert len(ids) == len(set(ids))
    assert set(ids) <= failing and not set(ids) & finished
    assert all(r.text is not None for r in got)


def test_iteration_rounds_stop_when_accuracy_stalls(spark, sf001):
    rows = sorted(inference_jobs.prompt_iteration_rounds(spark, sf001).collect(), key=lambda r: r.round)
    assert rows[0].round == 0 and len(rows) <= 4
    for prev, cur in zip(rows, rows[1:-1]):
        assert cur.matches > prev.matches


def test_classify_and_score_shares_sum_to_100(spark, sf001):
    report = inference_jobs.classify_and_score(spark, sf001).collect()
    for name in ("match", "mismatch"):
        shares = [r.percentage for r in report if r.report == name]
        if shares:
            assert abs(sum(shares) - 100.0) < 1e-6
