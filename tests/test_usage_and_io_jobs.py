"""Call accounting and file round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_frame
from triagekit.operators import usage as us
from triagekit.plans import usage_jobs
from triagekit.sources.csv_io import read_csv, read_csv_folder, write_csv_quoted


def test_usage_rollup_example(spark):
    calls = spark.createDataFrame(
        [("r", 1, 1, "s", "m", 10, 12, 60, 40, 100), ("r", 1, 2, "c", "m", 12, 15, 30, 10, 40),
         ("r", 1, 2, "c", "m", 12, 15, 30, 10, 40)],
        "run_id STRING, ticket_id BIGINT, call_no INT, stage STRING, model STRING, created BIGINT, "
        "received BIGINT, prompt_tokens BIGINT, completion_tokens BIGINT, total_tokens BIGINT")
    row = us.usage_rollup(calls).first()
    assert (row.calls, row.duration, row.total_tokens) == (2, 5, 140)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_latency_quantiles_within_rank_bound(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = usage_jobs.call_latency_quantiles(spark, root).collect()
    exact = duckdb_frame("""
        SELECT run_id, stage, 'duration' AS measure, list(received - created ORDER BY received - created) AS v
        FROM (SELECT DISTINCT * FROM model_calls) WHERE received IS NOT NULL GROUP BY ALL
        UNION ALL
        SELECT run_id, stage, 'tokens', list(total_tokens ORDER BY total_tokens)
        FROM (SELECT DISTINCT * FROM model_calls) WHERE total_tokens IS NOT NULL GROUP BY ALL""", root)
    values = {(r.run_id, r.stage, r.measure): list(r.v) for r in exact.itertuples()}
    assert len(got) == len(values)
    for r in got:
        v = values[(r.run_id, r.stage, r.measure)]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))


def test_csv_keeps_awkward_text(spark, scratch):
    # Invented cells: quotes, commas, newlines, emoji, edge spaces, empty and null.
    rows = [(1, 'say "hi", ok', "a\nb"), (2, "  edge  ", "🙂\ttab"), (3, "", None), (4, "x\r\ny\rz", "N/A")]
    df = spark.createDataFrame(rows, "id BIGINT, a STRING, b STRING")
    write_csv_quoted(df, f"{scratch}/c", sanitize=True)
    back = sorted(tuple(r) for r in read_csv(spark, f"{scratch}/c", df.schema).collect())
    assert back == [(1, 'say "hi", ok', "a\nb"), (2, "  edge  ", "🙂\ttab"), (3, "", None), (4, "x\ny\\rz", "N/A")]


def test_csv_folder_aligns_by_name(spark, scratch):
    folder = f"{scratch}/runs"
    a = spark.createDataFrame([(1, "x", "p")], "id BIGINT, a STRING, b STRING")
    b = spark.createDataFrame([("q", 2)], "b STRING, id BIGINT")
    write_csv_quoted(a.coalesce(1), f"{scratch}/tmp_a")
    write_csv_quoted(b.coalesce(1), f"{scratch}/tmp_b")
    import glob
    import os
    import shutil

    os.makedirs(folder)
    shutil.copy(glob.glob(f"{scratch}/tmp_a/*.csv")[0], f"{folder}/one.csv")
    shutil.copy(glob.glob(f"{scratch}/tmp_b/*.csv")[0], f"{folder}/two.csv")
    with open(f"{folder}/notes.txt", "w") as fh:
        fh.write("not a result file\n")
    schema = a.schema
    got = sorted(tuple(r) for r in read_csv_folder(spark, folder, schema).collect())
    assert got == [("one.csv", 1, "x", "p"), ("two.csv", 2, None, "q")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_tasks_share_a_large_csv_file(spark, scratch, line_end):
    # Invented cells as written and as read; one is longer than several splits.
    cells = [('"a ""b"", c"', 'a "b", c'), (f'"one{line_end}{line_end}""two"""', 'one\n\n"two"'), ('5" pipe', '5" pipe'),
             ('x"y"', 'x"y"'), ('""', ""), ("", None), ('"\U0001f642,"', "\U0001f642,"), (f'",{line_end}"', ",\n"),
             (f'"{("long" + line_end) * 200}"', "long\n" * 200)]
    picks = [(i, cells[i % 9], cells[i * i % 8]) for i in range(90)]
    lines = ['"id","a","b"', "", *[f"{i},{a[0]},{b[0]}" for i, a, b in picks]]
    with open(f"{scratch}/run, 1.csv", "w", encoding="utf-8", newline="") as file:
        file.write(line_end.join(lines))
    schema = spark.createDataFrame([], "b STRING, id BIGINT, a STRING").schema
    shared = read_csv_folder(spark, scratch, schema, split_bytes=150)
    assert shared.rdd.getNumPartitions() > 9
    rows = sorted((tuple(r) for r in shared.collect()), key=lambda r: r[2])
    assert rows == sorted((tuple(r) for r in read_csv_folder(spark, scratch, schema).collect()), key=lambda r: r[2])
    assert [r[1:] for r in rows] == [(b[1], i, a[1]) for i, a, b in picks]


def test_malformed_rows_of_a_large_csv_file_fail(spark, scratch):
    with open(f"{scratch}/ids.csv", "w") as file:
        file.write("id\n" + "1\n" * 50 + "one\n")
    schema = spark.createDataFrame([], "id BIGINT").schema
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv(spark, f"{scratch}/ids.csv", schema, split_bytes=20).collect()


def test_rewriting_a_version_replaces_only_it(spark, scratch):
    from triagekit.sources.sinks import read_versions, write_run_version

    df = spark.createDataFrame([("r1", 1), ("r1", 2), ("r2", 3)], "run_id STRING, v BIGINT")
    write_run_version(df, f"{scratch}/v")
    write_run_version(spark.createDataFrame([("r1", 9)], "run_id STRING, v BIGINT"), f"{scratch}/v")
    got = sorted(tuple(r) for r in read_versions(spark, f"{scratch}/v").select("run_id", "v").collect())
    assert got == [("r1", 9), ("r2", 3)]
    assert read_versions(spark, f"{scratch}/v").where(F.col("run_id") == "r2").count() == 1


def test_dotted_headers_and_placeholders(spark, scratch):
    # An invented spreadsheet export with a dotted header and an N/A cell.
    folder = f"{scratch}/export"
    import os

    os.makedirs(folder)
    with open(f"{folder}/july.csv", "w", encoding="utf-8") as fh:
        fh.write('"ticket.id","new-category-2"\n"7","N/A"\n"8","Refund - Status Check"\n')
    schema = spark.createDataFrame([], "ticket_id BIGINT, new_category_2 STRING").schema
    got = sorted(tuple(r)[1:] for r in read_csv_folder(spark, folder, schema, placeholders=True).collect())
    assert got == [(7, None), (8, "Refund - Status Check")]


def test_run_ids_stay_strings(spark, scratch):
    from triagekit.sources.sinks import read_versions, write_run_version

    write_run_version(spark.createDataFrame([("007", 1), ("12", 2)], "run_id STRING, v BIGINT"), f"{scratch}/v")
    assert sorted(r.run_id for r in read_versions(spark, f"{scratch}/v").collect()) == ["007", "12"]


def test_named_columns_of_a_folder_with_an_empty_file(spark, scratch):
    from pyspark.sql.types import StringType, StructField, StructType

    from triagekit.sources.csv_io import read_csv_columns, read_csv_folder

    schema = StructType([StructField(c, StringType()) for c in ("a", "b", "c")])
    for name, text in (("1.csv", '"a","b","c"\n"1","x\ny","3"\n'), ("2.csv", "")):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    assert [r.b for r in read_csv_folder(spark, scratch, schema).collect()] == ["x\ny"]
    assert [tuple(r) for r in read_csv_columns(spark, f"{scratch}/1.csv", schema, ["c", "a"]).collect()] == [("3", "1")]
