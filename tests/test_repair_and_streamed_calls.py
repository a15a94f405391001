"""Paid calls are made once: repaired rows, and tickets classified from a stream."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest

from triagekit.backends.offline import scripted_factory
from triagekit.plans import repair_jobs, ticket_jobs
from triagekit.streaming import classification as sc

SHEET = [(1, "FOOD", "food issues", "cold_drink", "drink was cold"), (2, None, None, "stale cake", "cake old"),
         (3, "APP", "app issues", "crash", "app crashed")]


def dims(spark):
    sheet = spark.createDataFrame(SHEET, "row_no BIGINT, level_1 STRING, level_1_description STRING, level_2 STRING, "
                                         "level_2_description STRING")
    crosswalk = spark.createDataFrame([("COLD DRINK", "Quality - Temperature")], "model_label STRING, reporting_label STRING")
    return sheet, crosswalk


def write(df, root, name):
    df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def run_tables(spark, root, rows):
    sheet, crosswalk = dims(spark)
    write(sheet, root, "taxonomy_sheet")
    write(crosswalk, root, "crosswalk")
    table = spark.createDataFrame(rows, "run_id STRING, ticket_id BIGINT, row_no BIGINT, summary STRING, level_1 STRING, level_2 STRING")
    text = ["gt_category_1", "gt_category_2", "gt_department", "level_1_scored", "level_2_scored"]
    table = table.selectExpr("*", *(f"CAST(NULL AS STRING) {c}" for c in text), "TIMESTAMP_NTZ '2026-07-01 00:00:00' finished_at")
    from triagekit.sources.tables import table_schema

    write(table.select(*table_schema("run_results").names), root, "run_results")


def test_only_missing_calls_are_made(spark, scratch):
    # Invented run rows: child call failed, parent misspelt, parent call failed, off-menu, finished, superseded.
    rows = [("r", 1, 1, "s1", "FOOD", None), ("r", 2, 2, "s2", " food\t", None), ("r", 3, 3, "s3", None, None),
            ("r", 4, 4, "s4", "OTHERS", None), ("r", 5, 5, "s5", "FOOD", "STALE CAKE"), ("r", 6, 6, "s6", "FOOD", None),
            ("r", 6, 7, "s6", "FOOD", "COLD DRINK"), ("r", 7, 8, None, None, None), ("r", 8, 9, "s8", None, None),
            ("r", 9, 10, "s9", "APP", None)]
    run_tables(spark, scratch, rows)
    replies = {"s1|COLD DRINK": "COLD DRINK", "s2|COLD DRINK": "STALE CAKE", "s3": "APP", "s3|CRASH": "CRASH", "s8": "odd"}
    held = lambda factory: {r.row_no: tuple(r)[3:7] for r in repair_jobs.repair_runs(
        spark, scratch, factory, store=f"{scratch}/store").collect()}
    want = {1: ("FOOD", "COLD DRINK", "Quality - Temperature", 1), 2: ("FOOD", "STALE CAKE", "STALE CAKE", 1),
            3: ("APP", "CRASH", "CRASH", 2), 9: ("odd", "odd", "odd", 1), 10: ("APP", None, None, 1)}
    assert held(scripted_factory(replies, fail=("s9",))) == want
    # The second run may ask only for the row that failed again: any other call would crash.
    others = tuple(f"s{i}" for i in range(1, 9))
    assert held(scripted_factory({}, default="CRASH", crash=others)) == want | {10: ("APP", "CRASH", "CRASH", 1)}
    assert spark.read.parquet(f"{scratch}/store_calls").count() == 7


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_repaired_rows_are_those_due(spark, request, tables):
    root = request.getfixturevalue(tables)
    sheet = spark.read.parquet(f"{root}/taxonomy_sheet.parquet")
    parents = {r.parent for r in repair_jobs.children_by_parent(sheet).collect()}
    last = duckdb.sql(f"""SELECT run_id, row_no, summary, level_1, level_2 FROM '{root}/run_results.parquet'
                          QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1""").fetchall()
    want = {(run, no): level for run, no, summary, level, child in last if summary is not None and child is None
            and (level is None or level in parents or level.strip().upper() in parents)}
    got = repair_jobs.repair_runs(spark, root).collect()
    assert {(r.run_id, r.row_no) for r in got} == set(want) and len(got) == len(want) > 0
    for r in got:
        level = want[r.run_id, r.row_no]
        assert level is None or r.level_1 in (level, level.strip().upper())
        assert r.calls == (2 if level is None and r.level_1 in parents else 1) and r.token_count > 0
        assert r.level_1 in parents or r.level_2 == r.level_1


def exports(spark, *rows):
    """Invented exports: ticket, month of export, transcript."""
    data = [(i, datetime(2026, month, 1), text) for i, month, text in rows]
    df = spark.createDataFrame(data, "ticket_id BIGINT, exported_at TIMESTAMP_NTZ, text STRING")
    from triagekit.sources.tables import table_schema

    return df.selectExpr(*(c.name if c.name in df.columns else f"CAST(NULL AS {c.dataType.simpleString()}) {c.name}"
                           for c in table_schema("tickets")))


def test_exported_tickets_are_asked_once(spark, scratch):
    sheet, crosswalk = dims(spark)
    source = f"{scratch}/exports"

    def land(factory, *rows):
        if rows:
            exports(spark, *rows).coalesce(1).write.mode("append").parquet(source)
        sc.start_ticket_classification(spark, source, sheet, crosswalk, factory, f"{scratch}/answers", f"{scratch}/checkpoint"
                                       ).awaitTermination()
        return {r.ticket_id: tuple(r)[1:5] for r in sc._answers(spark, f"{scratch}/answers").collect()}

    replies = {"chat 1": "s1", "s1": "FOOD", "s1|COLD DRINK": "COLD DRINK", "chat 2": "s2", "s2": "FOOD"}
    first = land(scripted_factory(replies, fail=("chat 3",), default="UNKNOWN"),
                 (1, 2, "chat 1"), (1, 3, "chat 1"), (2, 2, "chat 2"), (3, 2, "chat 3"), (4, 2, " \n"), (5, 2, None))
    assert first == {1: ("s1", "FOOD", "COLD DRINK", "Quality - Temperature"), 2: ("s2", "FOOD", "FOOD", "FOOD"),
                     3: (None, None, None, None)}
    assert land(scripted_factory({}, crash=("chat 1", "chat 2"))) == first  # nothing new has landed
    # Exported again: answered tickets are not asked again, the failed one is.
    second = land(scripted_factory({"chat 3": "s3", "s3": "x"}, crash=("chat 1", "chat 2", "s1", "s2")),
                  (1, 4, "chat 1"), (2, 4, "chat 2"), (3, 4, "chat 3"), (5, 4, "chat 5"))
    assert second == first | {3: ("s3", "x", "x", "x"), 5: ("UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN")}
    calls = spark.read.parquet(f"{scratch}/answers_calls")
    assert {r.ticket_id: r["count"] for r in calls.groupBy("ticket_id").count().collect()} == {1: 3, 2: 3, 3: 3, 5: 2}


def test_replayed_batch_repeats_no_answered_call(spark, scratch):
    sheet, crosswalk = dims(spark)
    source = f"{scratch}/exports"
    exports(spark, *((i, 2, f"chat {i}") for i in range(30))).coalesce(1).write.parquet(source)
    run = lambda factory: sc.start_ticket_classification(
        spark, source, sheet, crosswalk, factory, f"{scratch}/answers", f"{scratch}/checkpoint").awaitTermination()
    with pytest.raises(Exception):
        run(scripted_factory({}, default="FIRST", crash=("chat 7",)))
    run(scripted_factory({}, default="SECOND"))
    made = spark.read.json(f"{scratch}/answers_replies/batch-0/journal_summarize/*/*.jsonl")
    assert made.count() == made.select("request").distinct().count() == 30
    assert {r.summary for r in sc._answers(spark, f"{scratch}/answers").collect()} == {"FIRST", "SECOND"}


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_every_ticket_with_a_transcript_is_classified(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = sc.stream_classify_tickets(spark, root).collect()
    want = {t for t, text in duckdb.sql(f"SELECT ticket_id, text FROM '{root}/tickets.parquet'").fetchall() if text and text.strip()}
    assert {r.ticket_id for r in got} == want and len(got) == len(want)
    assert all(r.summary and r.level_1 and r.level_2 and r.token_count > 0 for r in got)


def test_small_batch_rewrites_only_its_buckets(spark, scratch):
    import os

    table = f"{scratch}/tickets"
    first = exports(spark, *((i, 2, f"old {i}") for i in range(200)))
    ticket_jobs.merge_tickets(first, table)
    merged = ticket_jobs.merge_tickets(exports(spark, (7, 3, "new"), (8, 1, "late"), (500, 3, "more")), table)
    texts = {r.ticket_id: r.text for r in merged.collect()}
    assert texts == {i: f"old {i}" for i in range(200)} | {7: "new", 500: "more"}
    written = [d for d in os.listdir(f"{table}/v000000001") if d.startswith("_bucket=")]
    assert 1 <= len(written) <= 3
