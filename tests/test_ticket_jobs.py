"""Ticket preparation and sampling jobs against reference SQL, plus sample laws."""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from triagekit.operators import sampling as sm
from triagekit.plans import ticket_jobs as jobs

CASES = [
    (jobs.drop_incomplete, jobs.DROP_INCOMPLETE_SQL),
    (jobs.filter_known_labels, jobs.FILTER_KNOWN_LABELS_SQL),
    (jobs.label_distribution, jobs.LABEL_DISTRIBUTION_SQL),
    (jobs.class_quota, jobs.CLASS_QUOTA_SQL),
    (jobs.stratified_sample, jobs.STRATIFIED_SAMPLE_SQL),
    (jobs.exclude_sampled, jobs.EXCLUDE_SAMPLED_SQL),
    (jobs.topup_sample, jobs.TOPUP_SAMPLE_SQL),
    (jobs.balanced_eval_set, jobs.BALANCED_EVAL_SET_SQL),
    (jobs.sample_per_class, jobs.SAMPLE_PER_CLASS_SQL),
    (jobs.sample_exact, jobs.SAMPLE_EXACT_SQL),
    (jobs.seeded_shuffle, jobs.SEEDED_SHUFFLE_SQL),
    (jobs.label_agreement, jobs.LABEL_AGREEMENT_SQL),
    (jobs.ingest_tickets, jobs.INGEST_TICKETS_SQL),
    (jobs.upsert_tickets, jobs.UPSERT_TICKETS_SQL),
    (jobs.upsert_reviews, jobs.UPSERT_REVIEWS_SQL),
    (jobs.dispute_rate_by_class, jobs.DISPUTE_RATE_BY_CLASS_SQL),
    (jobs.filter_trusted_labels, jobs.FILTER_TRUSTED_LABELS_SQL),
    (jobs.dedupe_run_results, jobs.DEDUPE_RUN_RESULTS_SQL),
    (jobs.dedupe_summaries, jobs.DEDUPE_SUMMARIES_SQL),
    (jobs.assemble_transcripts, jobs.ASSEMBLE_TRANSCRIPTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql):
    root = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, root), sql, root)


def _tickets(spark, sizes):
    rows, tid = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            tid += 1
            rows.append((tid, label))
    return spark.createDataFrame(rows, "ticket_id BIGINT, category_2 STRING")


def test_small_class_is_topped_up_to_target(spark):
    eligible = _tickets(spark, {"a": 2, "b": 18})
    sample, counts = sm.balanced_sample(eligible, target=10)
    ids = [r.ticket_id for r in sample.collect()]
    assert counts["quota"] == 5 and counts["stratified"] == 7 and counts["topup"] == 3
    assert len(ids) == len(set(ids)) == 10


def test_target_above_rows_takes_every_row_once(spark):
    eligible = _tickets(spark, {"a": 3, "b": 4, "c": 1})
    sample, counts = sm.balanced_sample(eligible, target=100)
    assert sorted(r.ticket_id for r in sample.collect()) == list(range(1, 9))


def test_more_classes_than_target_gives_uniform_draw(spark):
    eligible = _tickets(spark, {f"c{i}": 1 for i in range(12)})
    sample, counts = sm.balanced_sample(eligible, target=5)
    assert counts["quota"] == 0 and sample.count() == 5


def test_sample_does_not_depend_on_partitioning(spark):
    eligible = _tickets(spark, {"a": 40, "b": 300, "c": 7})
    one, _ = sm.balanced_sample(eligible.coalesce(1), target=60)
    many, _ = sm.balanced_sample(eligible.repartition(13), target=60)
    assert sorted(one.select("ticket_id", "drawn").collect()) == sorted(many.select("ticket_id", "drawn").collect())


def test_merged_reviews_hold_one_row_per_ticket(spark, scratch):
    schema = "ticket_id BIGINT, wrong_gt STRING, reviewer STRING, reviewed_at TIMESTAMP"
    day = lambda *rows: spark.createDataFrame(
        [(i, mark, "x", datetime(2026, 7, 1, hour)) for i, mark, hour in rows], schema)
    first, second = day((1, "1", 9), (2, None, 9)), day((1, None, 15), (3, "1", 8))
    late = day((1, "0", 7), (4, None, 7))
    held = lambda df: sorted((r.ticket_id, r.wrong_gt) for r in df.collect())
    assert held(jobs.merge_reviews(first, f"{scratch}/t")) == [(1, "1"), (2, None)]
    merged = [(1, None), (2, None), (3, "1")]
    assert held(jobs.merge_reviews(second, f"{scratch}/t")) == merged
    assert held(jobs.merge_reviews(first, f"{scratch}/t")) == merged
    os.makedirs(f"{scratch}/t/v000000003")  # a merge that was stopped
    assert held(jobs.merge_reviews(late, f"{scratch}/t")) == [*merged, (4, None)]


def test_large_quota_draws_first_rows_of_each_class(spark):
    eligible = _tickets(spark, {"big": 4000, "mid": 900, "tiny": 3}).withColumn(
        "category_2", F.when(F.col("category_2") != "mid", F.col("category_2")))
    drawn = {}
    for r in sm.stratified_sample(eligible, 1200).collect():
        drawn.setdefault(r.category_2, []).append((r.rank_in_class, r.ticket_id))
    held = {}
    for r in eligible.collect():
        held.setdefault(r.category_2, []).append(r.ticket_id)
    for name, ids in held.items():
        ids.sort(key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        assert sorted(drawn[name]) == list(enumerate(ids[:1200], start=1))


def test_ingest_quarantines_with_reasons(spark):
    # Invented exports: a blank transcript, a placeholder label and a clean row, one repeated.
    rows = [(1, "2026-02-01 00:00:00", "chat", "   ", "A", "Cls", "D", None),
            (2, "2026-02-01 00:00:00", "chat", "user: hi", "A", " n/a ", "D", None),
            (3, "2026-02-01 00:00:00", "chat", "user: hi", "N/A", "Cls", "D", None),
            (3, "2026-02-01 00:00:00", "chat", "user: hi", "N/A", "Cls", "D", None)]
    df = spark.createDataFrame(rows, "ticket_id BIGINT, e STRING, channel STRING, text STRING, category_1 STRING, "
                                     "category_2 STRING, department STRING, old_category_2 STRING")
    df = df.selectExpr("ticket_id", "CAST(e AS TIMESTAMP_NTZ) AS opened_at", "CAST(e AS TIMESTAMP_NTZ) AS exported_at",
                       "channel", "text", "category_1", "category_2", "department", "old_category_2")
    got = sorted((r.ticket_id, r.reason, r.category_1) for r in jobs.ingest_batch(df).collect())
    assert got == [(1, "no_text", "A"), (2, "no_label", "A"), (3, None, None)]
