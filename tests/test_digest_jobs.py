"""Reports condensed from many texts by calls of bounded size."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.oracle import duckdb_frame
from triagekit.backends.offline import scripted_factory
from triagekit.operators.digests import GAP, digest_groups
from triagekit.plans import digest_jobs as dj
from triagekit.plans.common import SCORED_RUNS_SQL
from triagekit.plans.evaluation_jobs import _TOP_PAIRS
from triagekit.sources.sinks import read_versions

LIMIT = 60


def digests_of(spark, scratch, texts, **backend):
    rows = spark.createDataFrame(texts, "team STRING, item STRING, text STRING")
    got, log = digest_groups(rows, "team", scripted_factory({}, default="a cause", **backend), scratch, "read", "merge", most=LIMIT)
    return {r.team: r for r in got.collect()}, log


def test_every_text_is_read_once_and_reports_are_merged_to_one(spark, scratch):
    # Long groups are dealt in several lots, so the largest needs several rounds.
    texts = [("large", f"t{i:04}", f"chat {i} " + "x" * (i % 40)) for i in range(900)]
    texts += [("long", "only", "é" * 1001), ("small", "b", "second"), ("small", "a", "first"), ("exact", "one", "y" * LIMIT)]
    got, log = digests_of(spark, scratch, texts)
    assert {team: r.digest for team, r in got.items()} == dict.fromkeys(["large", "long", "small", "exact"], "a cause")
    read = defaultdict(list)
    pieces = defaultdict(dict)
    for r in spark.read.parquet(f"{scratch}/round_0/read").collect():
        read[r.team, r.call].append(r.text)
        pieces[r.team, r.item][r.piece] = r.text
    assert all(len(GAP.join(parts)) <= LIMIT for parts in read.values())
    whole = {key: "".join(text for _, text in sorted(parts.items())) for key, parts in pieces.items()}
    assert whole == {(team, item): text for team, item, text in texts} and sum(map(len, read.values())) == sum(map(len, pieces.values()))
    calls = log.groupBy("team").count().collect()
    assert {r.team: r["count"] for r in calls} == {team: r.calls for team, r in got.items()}
    assert got["small"].calls == got["exact"].calls == 1 and log.select("stage").distinct().count() >= 4


def test_one_failed_call_leaves_no_digest(spark, scratch):
    texts = [("bad", "a", "x" * LIMIT), ("bad", "b", "broken"), ("good", "a", "fine")]
    got, _ = digests_of(spark, scratch, texts, fail=("broken",))
    assert (got["bad"].digest, got["bad"].calls, got["good"].digest) == (None, 2, "a cause")


def test_no_texts_give_no_digests(spark, scratch):
    assert digests_of(spark, scratch, [])[0] == {}


def test_reports_too_long_to_merge_count_as_failed(spark, scratch):
    rows = spark.createDataFrame([("t", str(i), "x" * LIMIT) for i in range(3)], "team STRING, item STRING, text STRING")
    got, _ = digest_groups(rows, "team", scripted_factory({}, default="y" * 40), scratch, "read", "merge", most=LIMIT)
    assert got.first().digest is None


CLASSES_SQL = """
SELECT c.category_2, count(*), sum(length(s.summary))::BIGINT
FROM (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1) c
JOIN (SELECT * FROM run_results WHERE regexp_matches(summary, '\\S')
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY run_id DESC, row_no DESC) = 1) s ON s.ticket_id = c.ticket_id
WHERE c.category_2 IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_class_digests_cover_every_summary(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = dj.class_digests(spark, root, most=2_000, factory=scripted_factory({}, default="a cause")).collect()
    want = duckdb_frame(CLASSES_SQL, root)
    assert sorted((r.category_2, r.tickets, r.characters) for r in got) == sorted(want.itertuples(index=False, name=None))
    assert got and all(r.digest == "a cause" and r.calls >= r.characters / 2_000 for r in got)
    assert any(r.calls > 1 for r in got)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_only_confused_labels_get_a_new_description(spark, request, scratch, tables):
    root = request.getfixturevalue(tables)
    got = {r.row_no: r for r in dj.refine_taxonomy(spark, root, scripted_factory({}, default="better words"), f"{scratch}/sheets").collect()}
    want = duckdb_frame(SCORED_RUNS_SQL + _TOP_PAIRS + """
        SELECT t.*, (SELECT coalesce(sum(occurrence), 0)::BIGINT FROM top WHERE c.reporting_label IN (top.truth, top.prediction)) AS mistakes
        FROM taxonomy_sheet t LEFT JOIN cw c ON c.model_label = upper(replace(t.level_2, '_', ' '))""", root)
    assert len(got) == len(want) and want.mistakes.max() > 0
    for old in want.astype(object).where(want.notna(), None).itertuples():
        new = got[old.row_no]
        expected = "better words" if old.mistakes and old.level_2_description is not None else old.level_2_description
        assert (new.level_1, new.level_1_description, new.level_2, new.level_2_description, new.mistakes) == (
            old.level_1, old.level_1_description, old.level_2, expected, old.mistakes)
    dj.refine_taxonomy(spark, root, scripted_factory({}, default="other words"), f"{scratch}/sheets")
    versions = read_versions(spark, f"{scratch}/sheets", "version")
    assert versions.count() == 2 * len(got) and versions.select("version").distinct().count() == 2


def test_failed_calls_keep_the_old_description(spark, sf0001):
    got = dj.refine_taxonomy(spark, sf0001, scripted_factory({}, default=" ")).drop("mistakes")
    sheet = spark.read.parquet(f"{sf0001}/taxonomy_sheet.parquet")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, sheet.select(got.columns).collect()))
