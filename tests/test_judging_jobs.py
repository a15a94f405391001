"""Second opinions on mismatches."""

from __future__ import annotations

import duckdb
import pytest

from tests.oracle import duckdb_frame
from triagekit.backends.offline import scripted_factory
from triagekit.plans import judging_jobs as jd
from triagekit.plans.common import SCORED_RUNS_SQL

CASES_SQL = SCORED_RUNS_SQL + """,
last AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY row_no DESC) = 1)
SELECT ticket_id, gt_category_2, prediction, count(DISTINCT run_id) FROM last
WHERE gt_category_2 <> prediction AND ticket_id NOT IN (SELECT ticket_id FROM reviews)
  AND ticket_id IN (SELECT ticket_id FROM tickets WHERE regexp_matches(text, '\\S')) GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_open_mismatch_is_judged_once(spark, request, scratch, tables):
    root = request.getfixturevalue(tables)
    got = jd.judge_mismatches(spark, root, store=f"{scratch}/verdicts").collect()
    want = duckdb_frame(CASES_SQL, root)
    assert sorted((r.ticket_id, r.truth, r.prediction, r.runs) for r in got) == sorted(want.itertuples(index=False, name=None))
    for r in got:
        assert r.wrong_gt == {"prediction": r.prediction, "neither": "1"}.get(r.verdict)
    assert len({r.verdict for r in got}) >= 2
    if len(got) >= 1000:
        assert 0.4 < sum(r.truth_first for r in got) / len(got) < 0.6
    # The second run fails if it calls the model for anything.
    texts = tuple(t for (t,) in duckdb.sql(f"SELECT DISTINCT text FROM '{root}/tickets.parquet' WHERE text IS NOT NULL").fetchall())
    again = jd.judge_mismatches(spark, root, scripted_factory({}, crash=texts), f"{scratch}/verdicts").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    assert spark.read.parquet(f"{scratch}/verdicts_calls").count() == len(got)


def test_failed_calls_stay_open(spark, sf0001, scratch):
    texts = tuple(t for (t,) in duckdb.sql(f"SELECT DISTINCT text FROM '{sf0001}/tickets.parquet' WHERE text IS NOT NULL").fetchall())
    failed = jd.judge_mismatches(spark, sf0001, scripted_factory({}, fail=texts), f"{scratch}/verdicts").collect()
    assert failed and all(r.verdict is None and r.wrong_gt is None for r in failed)
    then = jd.judge_mismatches(spark, sf0001, scripted_factory({}, default=" neither\n"), f"{scratch}/verdicts").collect()
    assert len(then) == len(failed) and all((r.verdict, r.wrong_gt) == ("neither", "1") for r in then)


def test_reading_of_replies(spark):
    rows = [("App", "Web", "App", "truth"), ("App", "Web", " web\n", "prediction"), ("App", "APP", "APP", "prediction"),
            ("App", "APP", "app", None), ("App", "Web", "Neither", "neither"), ("App", "Web", "App or Web", None), ("App", "Web", None, None)]
    got = spark.createDataFrame(rows, "truth STRING, prediction STRING, reply STRING, want STRING").withColumn("got", jd.verdict_of("reply"))
    assert all(r.got == r.want for r in got.collect())


def test_new_verdict_table_needs_no_python_worker(spark, scratch):
    from pyspark.sql.types import StructType

    from triagekit.sources.sinks import read_merged

    empty = read_merged(spark, f"{scratch}/none", StructType.fromDDL(jd.VERDICT_DDL))
    assert empty.columns == [*jd.CASE, "verdict"] and empty.count() == 0
    assert "RDD" not in empty._jdf.queryExecution().analyzed().toString()
