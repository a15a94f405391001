"""Text and lookup jobs against reference SQL; summary sections against a
plain-Python reading of the same rule."""

from __future__ import annotations

import re

import pytest

from tests.oracle import assert_matches_sql
from triagekit.functions import replies as rp
from triagekit.functions import text as tf
from triagekit.plans import lookup_jobs, text_jobs

CASES = [
    (lookup_jobs.enrich_predictions, lookup_jobs.ENRICH_PREDICTIONS_SQL),
    (lookup_jobs.parent_lookup, lookup_jobs.PARENT_LOOKUP_SQL),
    (lookup_jobs.parent_lookup_nested, lookup_jobs.PARENT_LOOKUP_NESTED_SQL),
    (lookup_jobs.parent_level_accuracy, lookup_jobs.PARENT_LEVEL_ACCURACY_SQL),
    (text_jobs.clean_text, text_jobs.CLEAN_TEXT_SQL),
    (text_jobs.fold_label_case, text_jobs.FOLD_LABEL_CASE_SQL),
    (text_jobs.sanitize_text, text_jobs.SANITIZE_TEXT_SQL),
    (text_jobs.normalize_whitespace, text_jobs.NORMALIZE_WHITESPACE_SQL),
    (text_jobs.double_quotes, text_jobs.DOUBLE_QUOTES_SQL),
    (text_jobs.parse_scored_reply, text_jobs.PARSE_SCORED_REPLY_SQL),
    (text_jobs.confidence_band, text_jobs.CONFIDENCE_BAND_SQL),
    (text_jobs.render_prompt, text_jobs.RENDER_PROMPT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, root), sql, root)


_HEADINGS = ["customer sentiment", "sentiment", "cause of issue", "problem", "primary issue", "concern",
             "overall summary", "resolution"]
_FIELDS = {"sentiment": ("customer sentiment", "sentiment"), "cause": ("cause of issue", "problem"),
           "issue": ("primary issue", "concern"), "overall": ("overall summary", "resolution")}


def _sections_by_scanning(summary):
    """Scan once for every heading occurrence, then cut the text between them."""
    if summary is None:
        return {k: None for k in _FIELDS}
    low = summary.lower()
    hits = []
    for i in range(len(summary)):
        if i > 0 and not summary[i - 1].isspace():
            continue
        for h in _HEADINGS:
            if low.startswith(h + ":", i):
                if h == "sentiment" and low[max(0, i - 9):i].rstrip().endswith("customer") and i >= 9 \
                        and summary[i - 1] == " " and low[i - 9:i - 1] == "customer":
                    continue
                hits.append((i, h))
                break
    values = {}
    for n, (pos, h) in enumerate(hits):
        start = pos + len(h) + 1
        end = hits[n + 1][0] if n + 1 < len(hits) else len(summary)
        v = summary[start:end].strip()
        v = v[:-1] if v.endswith(".") else v
        values.setdefault(h, v)
    return {k: values.get(a, values.get(b)) for k, (a, b) in _FIELDS.items()}


def test_summary_fields_match_scanning(spark, sf001):
    got = text_jobs.summary_fields(spark, sf001).collect()
    summaries = {(r.run_id, r.row_no): r.summary
                 for r in spark.read.parquet(f"{sf001}/run_results.parquet").select("run_id", "row_no", "summary").collect()}
    for r in got:
        want = _sections_by_scanning(summaries[(r.run_id, r.row_no)])
        assert {k: getattr(r, k) for k in _FIELDS} == want, summaries[(r.run_id, r.row_no)]


def test_summary_fields_one_line_and_multi_line(spark):
    # Invented summaries in the two layouts models produce.
    df = spark.createDataFrame([
        ("Customer sentiment: Negative. Cause of issue: rider late. Primary Issue: cold drink. Overall Summary: refunded.",),
        ("Sentiment: neutral\nConcern: wants refund\nProblem: n/a\nResolution: escalated.\n",),
        (None,),
    ], "s STRING")
    rows = df.select(*[rp.summary_section("s", k).alias(k) for k in _FIELDS]).collect()
    assert tuple(rows[0]) == ("Negative", "rider late", "cold drink", "refunded")
    assert tuple(rows[1]) == ("neutral", "n/a", "wants refund", "escalated")
    assert tuple(rows[2]) == (None, None, None, None)


def test_clean_label_keeps_double_space(spark):
    row = spark.createDataFrame([("Café - Menu_1 (New)",)], "s STRING").select(tf.clean_label("s")).first()
    assert row[0] == "café  menu_1 new"


def test_percent_text_half_up(spark):
    df = spark.createDataFrame([(1, 32), (1, 8000), (0, 0), (2, 3)], "n BIGINT, d BIGINT")
    got = [r[0] for r in df.select(tf.percent_text("n", "d")).collect()]
    assert got == ["3.13%", "0.01%", None, "66.67%"]


def test_sanitize_cr_rule(spark):
    row = spark.createDataFrame([("a\r\nb\rc",)], "s STRING").select(tf.sanitize_text("s")).first()
    assert row[0] == "a\nb\\rc"


def test_parse_scored_reply_cases(spark):
    # Invented replies: plain, string number, fraction, fenced, broken, out of range.
    replies = ['{"category": "A", "confidence": 85}', '{"category": "A", "confidence": "85"}',
               '{"category": "A", "confidence": 85.5}', '```json\n{"category": "B", "confidence": 20}\n```',
               '{"category": "A", "conf', '{"category": "A", "confidence": 0.4}']
    df = spark.createDataFrame([(r,) for r in replies], "r STRING")
    got = [tuple(x) for x in df.select(rp.parse_scored_reply("r").alias("p")).select("p.*").collect()]
    assert got == [("A", 85.0, True), ("A", 85.0, True), ("A", 85.5, True), ("B", 20.0, True),
                   (None, None, False), ("A", None, True)]
    assert re.fullmatch(r"\d+", "1")


def test_unicode_white_space_is_trimmed_and_kept_by_cleaning(spark):
    # Invented cells with no-break space, next-line and vertical tab around text.
    df = spark.createDataFrame([("  a b\u0085\x0b",), ("\u0085",)], "s STRING")
    rows = df.select(tf.trim_space("s").alias("t"), tf.is_blank("s").alias("b"),
                     tf.clean_label("s").alias("c")).collect()
    assert (rows[0].t, rows[0].b, rows[0].c) == ("a b", False, "  a b\u0085\x0b")
    assert (rows[1].t, rows[1].b) == ("", True)


def test_only_one_json_object_is_a_scored_reply(spark):
    from triagekit.functions import replies

    # Replies made up for the test.
    cases = {'{"category": "A", "confidence": "85"}': ("A", 85.0, True), "{'category': 'A'}": (None, None, False),
             '{"category": "A"} I am sure.': (None, None, False), '{"category": "A"}, {"category": "B"}': (None, None, False),
             '{"category": "A", "confidence": "85f"}': ("A", None, True), '["A"]': (None, None, False),
             '```json\n{"category": "A", "confidence": 7.5}\n```': ("A", 7.5, True), "": (None, None, False)}
    rows = spark.createDataFrame([(c,) for c in cases], "reply string").select("reply", replies.parse_scored_reply("reply").alias("p"))
    assert {r.reply: tuple(r.p) for r in rows.collect()} == cases


def test_heading_on_the_line_after_customer(spark):
    from triagekit.functions import replies

    rows = spark.createDataFrame([("Concern: refund for the customer\nSentiment: negative",),
                                  ("Customer sentiment: calm Problem: late",)], "s string")
    assert [r[0] for r in rows.select(replies.summary_section("s", "sentiment")).collect()] == ["negative", "calm"]


def test_offline_summaries_read_the_whole_transcript():
    from triagekit.backends.offline import KeywordBackend

    long = "the agent said that this and " * 200
    assert "reimbursement" in KeywordBackend()._summary(long + "reimbursement", 5).split()
