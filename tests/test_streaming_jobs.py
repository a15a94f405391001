"""Streaming jobs: final results equal the batch reports, also across restarts."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches_sql
from triagekit.plans import evaluation_jobs
from triagekit.streaming import jobs


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_run_accuracy_equals_batch(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(jobs.stream_run_accuracy(spark, root), jobs.STREAM_RUN_ACCURACY_SQL, root)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_usage_rollup_equals_batch(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(jobs.stream_usage_rollup(spark, root), jobs.STREAM_USAGE_ROLLUP_SQL, root)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stream_ticket_intake_equals_batch(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(jobs.stream_ticket_intake(spark, root), jobs.STREAM_TICKET_INTAKE_SQL, root)


def _split_into_files(spark, root, name, folder, parts):
    df = spark.read.parquet(f"{root}/{name}.parquet")
    # Shuffled into several files so that batches arrive in no particular order.
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_ticket_intake_survives_restart(spark, sf001, scratch):
    landing, staged = f"{scratch}/landing", f"{scratch}/staged"
    files = _split_into_files(spark, sf001, "tickets", staged, 4)
    os.makedirs(landing)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    for i, name in enumerate(files):
        os.link(f"{staged}/{name}", f"{landing}/{name}")
        if i in (1, 3):
            jobs.start_ticket_intake(spark, landing, table, ck, files_per_trigger=1,
                                     compact_every=3).awaitTermination()
    current, _ = jobs.read_intake(spark, table)
    assert_matches_sql(current, jobs.STREAM_TICKET_INTAKE_SQL, sf001)


def test_run_accuracy_survives_restart(spark, sf001, scratch):
    landing, staged = f"{scratch}/landing", f"{scratch}/staged"
    files = _split_into_files(spark, sf001, "run_results", staged, 5)
    os.makedirs(landing)
    crosswalk = spark.read.parquet(f"{sf001}/crosswalk.parquet")
    aliases = spark.read.parquet(f"{sf001}/aliases.parquet")
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    for i, name in enumerate(files):
        os.link(f"{staged}/{name}", f"{landing}/{name}")
        if i in (0, 2, 4):
            jobs.start_run_accuracy(spark, landing, crosswalk, aliases, table, ck).awaitTermination()
    got = {r.run_id: (r.total_records, r.total_matches) for r in jobs.read_run_accuracy(spark, table).collect()}
    want = {r.run_id: (r.total_records, r.total_matches)
            for r in evaluation_jobs.accuracy_summary(spark, sf001).collect()}
    assert got == want


def test_compaction_keeps_the_current_rows(spark, scratch):
    from triagekit.streaming.changes import compact, read_current, write_batch

    table = f"{scratch}/log"
    write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k BIGINT, v STRING"), 0, table)
    write_batch(spark.createDataFrame([(1, "c")], "k BIGINT, v STRING"), 1, table)
    assert compact(spark, table, ["k"]) == 1
    write_batch(spark.createDataFrame([(2, "d"), (3, "e")], "k BIGINT, v STRING"), 2, table)
    write_batch(spark.createDataFrame([(2, "d"), (3, "e")], "k BIGINT, v STRING"), 2, table)
    got = sorted(tuple(r) for r in read_current(spark, table, ["k"]).collect())
    assert got == [(1, "c"), (2, "d"), (3, "e")]


def test_usage_rollup_survives_restart(spark, sf001, scratch):
    landing, staged = f"{scratch}/landing", f"{scratch}/staged"
    files = _split_into_files(spark, sf001, "model_calls", staged, 4)
    os.makedirs(landing)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    for i, name in enumerate(files):
        os.link(f"{staged}/{name}", f"{landing}/{name}")
        if i in (0, 3):
            jobs.start_usage_rollup(spark, landing, table, ck, files_per_trigger=1).awaitTermination()
    assert_matches_sql(jobs.read_usage_rollup(spark, table), jobs.STREAM_USAGE_ROLLUP_SQL, sf001)


@pytest.mark.parametrize("job", [jobs.stream_run_accuracy, jobs.stream_usage_rollup, jobs.stream_ticket_intake])
def test_tables_stored_as_folders_give_the_same_result(spark, sf0001, scratch, job):
    for name in ("run_results", "model_calls", "tickets", "crosswalk", "aliases"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one, many = job(spark, sf0001), job(spark, scratch)
    assert one.count() == many.count() > 0
    assert one.exceptAll(many).count() == 0
