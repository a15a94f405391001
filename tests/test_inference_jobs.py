"""Model stages with offline backends: routing, accounting, resume and retries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from triagekit.backends.offline import scripted_factory
from triagekit.operators import inference as inf
from triagekit.plans import inference_jobs as jobs


def _menu_sheet(spark):
    rows = [(1, "FOOD", "food issues", "cold_drink", "drink was cold"), (2, None, None, "stale cake", "cake old"),
            (3, "APP", "app issues", "crash", "app crashed"), (4, "EMPTY", "no children", None, None)]
    return spark.createDataFrame(
        rows, "row_no BIGINT, level_1 STRING, level_1_description STRING, level_2 STRING, level_2_description STRING")


def _crosswalk(spark):
    return spark.createDataFrame([("COLD DRINK", "Quality - Temperature")], "model_label STRING, reporting_label STRING")


def test_cascade_routes_and_counts_calls(spark, scratch):
    # Invented summaries and scripted replies: on-menu, trailing space, empty menu, off-menu.
    rows = spark.createDataFrame(
        [(1, "s1"), (2, "s2"), (3, "s3"), (4, "s4"), (5, None)], "ticket_id BIGINT, summary STRING")
    replies = {"s1": "FOOD", "s1|COLD DRINK": "COLD DRINK", "s2": "FOOD ", "s3": "EMPTY", "s4": "Something else"}
    factory = scripted_factory(replies)
    menus = inf.compile_menus(_menu_sheet(spark))
    result, log = inf.cascade(rows, factory, menus, _crosswalk(spark), scratch)
    got = {r.ticket_id: (r.level_1, r.level_2, r.level_2_category_2, r.calls) for r in result.collect()}
    assert got[1] == ("FOOD", "COLD DRINK", "Quality - Temperature", 2)
    assert got[2] == ("FOOD ", "FOOD ", "FOOD ", 1)
    # A parent named only on a row without a child has no routing edges.
    assert got[3] == ("EMPTY", "EMPTY", "EMPTY", 1)
    assert got[4] == ("Something else", "Something else", "Something else", 1)
    assert got[5] == (None, None, None, 0)
    assert log.count() == 5


def test_retried_stage_reuses_journal(spark, scratch):
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(20)], "ticket_id BIGINT, text STRING")
    factory = scripted_factory({})
    first = inf.summarize(rows, factory, f"{scratch}/a")
    assert first.where("called").count() == 20
    # A second attempt over the same journal answers from it; the replies match.
    from triagekit.backends.stage import call_model

    again = call_model(rows, scripted_factory({}, default="DIFFERENT"), keys=["ticket_id"],
                       system=inf.SUMMARY_PROMPT, user="text", max_tokens=inf.SUMMARY_CAP,
                       journal=f"{scratch}/a/journal_summarize")
    assert {r.reply for r in again.collect()} == {"UNKNOWN"}


def test_failed_summary_skips_classification(spark, scratch):
    rows = spark.createDataFrame([(1, "ok"), (2, "bad")], "ticket_id BIGINT, text STRING")
    factory = scripted_factory({"ok": "a summary"}, fail=("bad",))
    done = inf.summarize(rows, factory, scratch)
    got = {r.ticket_id: (r.summary, r.error) for r in done.collect()}
    assert got[1] == ("a summary", None) and got[2][0] is None and got[2][1]


def test_classify_tickets_laws(spark, sf001):
    predictions = jobs.classify_tickets(spark, sf001)
    rows = predictions.collect()
    assert len(rows) == len({r.ticket_id for r in rows})
    sheet = spark.read.parquet(f"{sf001}/taxonomy_sheet.parquet")
    parents = {r.parent for r in inf.tx.children_by_parent(sheet).collect()}
    for r in rows:
        assert r.token_count > 0
        if r.level_1 not in parents:
            assert r.level_2 == r.level_1
    assert predictions.columns == jobs.PREDICTION_COLUMNS
    assert len(rows) == min(3000, len(rows))


def test_incremental_inference_makes_no_calls_when_finished(spark, sf001, scratch):
    store = f"{scratch}/store"
    first = jobs.incremental_inference(spark, sf001, store=store)
    n = first.count()
    assert n > 0
    again = jobs.incremental_inference(spark, sf001, store=store)
    assert again.count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_resume_from_offset_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(jobs.resume_from_offset(spark, root), jobs.RESUME_FROM_OFFSET_SQL, root)


def test_resume_from_offset_small_offset(spark, sf001):
    got = jobs.resume_from_offset(spark, sf001, offset=100).collect()
    runs = spark.read.parquet(f"{sf001}/run_results.parquet").where(
        "run_id = 'r20260706_sum1_cls1' AND summary IS NOT NULL").select("row_no").collect()
    ordered = sorted(r.row_no for r in runs)
    assert sorted((r.position, r.row_no) for r in got) == [(i + 1, x) for i, x in enumerate(ordered)][100:]


def test_interrupted_stage_resumes_without_repeating_calls(spark, scratch):
    from triagekit.backends.stage import call_model

    rows = spark.createDataFrame([(i, f"row {i}") for i in range(40)], "ticket_id BIGINT, text STRING")
    journal = f"{scratch}/journal"

    def run(factory):
        out = call_model(rows, factory, keys=["ticket_id"], system="s", user="text", max_tokens=10,
                         journal=journal, num_partitions=4)
        return out.collect()

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        with pytest.raises(Exception):
            run(scripted_factory({}, crash=("row 37",)))
        answered_before = spark.read.json(f"{journal}/*/*.jsonl").count()
        assert 0 < answered_before < 40
        got = run(scripted_factory({}))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    journal_rows = spark.read.json(f"{journal}/*/*.jsonl")
    assert journal_rows.count() == 40 and journal_rows.select("request").distinct().count() == 40
    assert journal_rows.select(F.input_file_name()).distinct().count() <= 8  # one for each attempt of a task
    assert sorted(r.ticket_id for r in got) == list(range(40)) and all(r.reply == "UNKNOWN" for r in got)


def test_model_partitions_follow_the_session_setting(spark):
    from triagekit.backends.stage import PARTITIONS_KEY, call_model

    rows = spark.createDataFrame([(i, f"t{i}") for i in range(12)], "ticket_id BIGINT, text STRING")
    spark.conf.set(PARTITIONS_KEY, "3")
    try:
        out = call_model(rows, scripted_factory({}), keys=["ticket_id"], system="s", user="text",
                         max_tokens=5)
        assert out.rdd.getNumPartitions() == 3 and out.count() == 12
    finally:
        spark.conf.unset(PARTITIONS_KEY)


def _chats(spark, texts):
    """Invented tickets with the given transcripts, and a summary table without rows."""
    tickets = spark.createDataFrame(list(texts.items()), "ticket_id BIGINT, text STRING").withColumn(
        "exported_at", F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00")))
    summaries = spark.createDataFrame([], "ticket_id BIGINT, prompt_version STRING, model STRING, summary STRING")
    return tickets.select("ticket_id"), tickets, summaries


def test_resume_summarizes_only_the_unfinished_half(spark, scratch):
    ids, tickets, _ = _chats(spark, {i: f"chat {i}" for i in range(10)})
    finished = spark.createDataFrame([(i, "sum-v3", "m", "s") for i in range(0, 10, 2)],
                                     "ticket_id BIGINT, prompt_version STRING, model STRING, summary STRING")
    run = lambda name: jobs.resume_summaries(spark, ids, tickets, finished, scripted_factory({}), "sum-v3", "m",
                                             f"{scratch}/store", f"{scratch}/{name}")
    assert sorted(r.ticket_id for r in run("run1").collect()) == [1, 3, 5, 7, 9]
    assert run("run2").count() == 0


def test_failed_summary_is_not_finished(spark, scratch):
    ids, tickets, none = _chats(spark, {1: "good", 2: "bad"})
    run = lambda name, **kw: jobs.resume_summaries(spark, ids, tickets, none, scripted_factory({}, **kw), "sum-v3", "m",
                                                   f"{scratch}/store", f"{scratch}/{name}")
    assert {r.ticket_id: r.summary is None for r in run("r1", fail=("bad",)).collect()} == {1: False, 2: True}
    assert [r.ticket_id for r in run("r2").collect()] == [2]


def test_stopped_run_repeats_no_answered_call(spark, sf001, scratch):
    pending = jobs.incremental_inference(spark, sf001, store=f"{scratch}/other", factory=scripted_factory({}))
    one = pending.orderBy("ticket_id").first().ticket_id
    text = spark.read.parquet(f"{sf001}/tickets.parquet").where(F.col("ticket_id") == one).orderBy(
        F.desc("exported_at")).first().text
    with pytest.raises(Exception):
        jobs.incremental_inference(spark, sf001, store=f"{scratch}/store",
                                   factory=scripted_factory({}, default="FIRST", crash=(text,)))
    got = jobs.incremental_inference(spark, sf001, store=f"{scratch}/store",
                                     factory=scripted_factory({}, default="SECOND"))
    assert {r.summary for r in got.select("summary").distinct().collect()} == {"FIRST", "SECOND"}
    calls = spark.read.json(f"{scratch}/store_replies/*/*/*/*/*.jsonl")
    assert calls.count() == calls.select("request").distinct().count() == got.count() == pending.count()


def test_resummarizing_twice_adds_nothing(spark, sf001, scratch):
    first = jobs.resummarize_failures(spark, sf001, summary_table=f"{scratch}/t").count()
    assert first > 0
    assert jobs.resummarize_failures(spark, sf001, summary_table=f"{scratch}/t").count() == 0
    assert spark.read.parquet(f"{scratch}/t").count() == first


def test_tidied_replies_reach_their_child_menu(spark, scratch):
    rows = spark.createDataFrame([(2, "s2")], "ticket_id BIGINT, summary STRING")
    factory = scripted_factory({"s2": "food ", "s2|COLD DRINK": " Cold drink"})
    result, _ = inf.cascade(rows, factory, inf.compile_menus(_menu_sheet(spark)), _crosswalk(spark), scratch,
                            tidy_replies=True)
    assert result.first()[1:5] == ("FOOD", "COLD DRINK", "Quality - Temperature", 2)


def test_prompts_are_not_shuffled(spark):
    from triagekit.backends.stage import call_model

    rows = spark.createDataFrame([(1, "t", "FOOD")], "ticket_id BIGINT, text STRING, level_1 STRING")
    menus = inf.compile_menus(_menu_sheet(spark)).level2
    out = call_model(rows, scripted_factory({}), keys=["ticket_id"], system="a long prompt {context}", user="text",
                     max_tokens=5, menus=menus, menu_of="level_1")
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "a long prompt" not in plan
    assert plan.index("Join") < plan.index("RepartitionByExpression")  # menus join rows already spread


def test_replies_are_recorded_as_they_arrive_and_read_along(scratch):
    from triagekit.backends.journal import CALL_ROWS, Journal

    reply = {"text": "t", "error": None}
    for attempt in range(2):  # replies of a group arrive in any order; the second attempt was cut off in a line
        book = Journal(f"file://{scratch}", 0, 1)
        for start in range(attempt * 500, attempt * 500 + 500, CALL_ROWS):
            for at in reversed(range(start, min(start + CALL_ROWS, attempt * 500 + 500))):
                book.record(at, f"r{at}", reply)
    book.file.write(b'{"at": 1000, "request"')
    later = Journal(f"file://{scratch}", 0, 1)
    seen = []
    for first in range(0, 1000, 10):
        known = later.known(first, first + 9)
        seen += sorted(known, key=lambda r: int(r[1:]))
        assert len(later.waiting) <= 11
    assert seen == [f"r{at}" for at in range(1000)]


def test_journal_addresses_that_python_can_open():
    from triagekit.backends.journal import python_address

    assert python_address("s3a://bucket/a%20b") == "s3://bucket/a%20b"
    assert python_address("wasbs://box@store.blob.core.windows.net/x") == "abfss://box@store.dfs.core.windows.net/x"
    assert python_address("dbfs:///work/x") == "file:///dbfs/work/x"
    assert python_address("file:///tmp/x") == "file:///tmp/x"
    with pytest.raises(ValueError, match="triagekit.model.journal"):
        python_address("swift://box/x")


def test_journal_in_another_folder(spark, scratch):
    from triagekit.backends.stage import JOURNAL_KEY

    rows = spark.createDataFrame([(1, "x")], "ticket_id BIGINT, text STRING")
    spark.conf.set(JOURNAL_KEY, f"{scratch}/elsewhere")
    try:
        inf.summarize(rows, scripted_factory({}), f"{scratch}/run")
    finally:
        spark.conf.unset(JOURNAL_KEY)
    assert spark.read.json(f"{scratch}/elsewhere/*/*/*.jsonl").count() == 1


def test_default_run_repeats_no_call(spark, sf0001):
    first = jobs.incremental_inference(spark, sf0001, model="m-default", factory=scripted_factory({}, default="FIRST"))
    again = jobs.incremental_inference(spark, sf0001, model="m-default", factory=scripted_factory({}, default="SECOND"))
    assert first.count() == again.count() > 0
    assert {r.summary for r in again.select("summary").distinct().collect()} == {"FIRST"}


def test_failing_ticket_with_an_empty_text_is_summarized(spark, scratch):
    ids, tickets, none = _chats(spark, {1: "chat", 2: "", 3: None})
    run = lambda name, **kw: {r.ticket_id for r in jobs.resume_summaries(
        spark, ids, tickets, none, scripted_factory({}), "sum-v3", "m", f"{scratch}/{name}", f"{scratch}/run-{name}", **kw).collect()}
    assert run("a") == {1} and run("b", empty=True) == {1, 2}


def test_a_task_holds_few_replies_at_a_time(spark, scratch):
    from triagekit.backends.stage import call_model

    class Wordy:
        """Answers with long texts and reports the bytes that Python holds as the token count."""

        def __init__(self):
            import tracemalloc

            tracemalloc.start()

        def arriving(self, requests):
            import tracemalloc

            for i in range(len(requests)):
                yield i, {"text": f"{i:020000d}", "model": "m", "prompt_tokens": 0, "completion_tokens": 0,
                          "total_tokens": tracemalloc.get_traced_memory()[0], "created": 0, "received": 0, "error": None}

    rows = spark.range(3000).select(F.col("id").alias("ticket_id"), F.lit("t").alias("text"))
    out = call_model(rows, Wordy, keys=["ticket_id"], system="s", user="text", max_tokens=5, num_partitions=1)
    got = out.agg(F.count("reply").alias("n"), F.max("total_tokens").alias("held")).first()
    assert got.n == 3000 and got.held < 30_000_000  # all replies together are twice that


def test_cascade_keeps_a_carried_text_once(spark, scratch):
    rows = spark.createDataFrame([(1, "one text")], "ticket_id BIGINT, summary STRING")
    result, _ = inf.cascade(rows, scripted_factory({}), inf.compile_menus(_menu_sheet(spark)), _crosswalk(spark), scratch,
                            carry=["summary"])
    assert result.first().summary == "one text"
    assert list(spark.read.parquet(f"{scratch}/level_1").first()).count("one text") == 1
