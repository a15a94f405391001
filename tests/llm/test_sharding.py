"""Shards against the laws they keep: nearly equal bytes, gapless slots, copies side by side."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from triagekit.llm.sharding import document_shards, shard_documents

SCHEMA = "doc_id long, text string, shard string, key string, size string"


def texts(seed: int, n: int = 3000):
    """Random texts; one of them makes up a third of the rows, and a few are long."""
    rng = random.Random(seed)
    made = [rng.choice(["é", "a b "]) * rng.randint(0, 60) + str(i) for i in range(n)]
    made[: n // 3] = ["copied " * 20] * (n // 3)
    made[-4:] = [None, "", "long " * 3000, "long " * 3000]
    return made


@pytest.mark.parametrize("seed", [1, 2])
def test_shards_are_equal_and_whole(spark, seed):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts(seed))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = shard_documents(docs, shards=9, part_bytes=5000).collect()
    assert {r.document.doc_id: tuple(r.document) for r in got} == {r[0]: r for r in rows} and len(got) == len(rows)
    slots, size, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        assert r["size"] == len((r.document.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
        homes[r.document.text or ""].add(r.shard)
    assert sorted(slots) == list(range(9))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 9
    longest = max(r["size"] for r in got)
    assert all(abs(s - mean) <= longest + 0.002 * mean for s in size.values())
    assert len(homes.pop("copied " * 20)) > 1  # too large for one shard
    assert sum(len(shards) > 1 for shards in homes.values()) <= 1
    again = shard_documents(docs.repartition(5), shards=9, part_bytes=5000).collect()
    assert {(r.document.doc_id, r.shard, r.slot) for r in again} == {(r.document.doc_id, r.shard, r.slot) for r in got}


def test_boundaries_meet_the_tolerance(spark):
    docs = spark.range(40_000).selectExpr("id doc_id", "repeat('x', 84) text")  # one text: ids decide alone
    sizes = [r["count"] for r in shard_documents(docs, shards=7).groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 2 * 0.001 * 40_000 / 7 + 1


def test_few_odd_and_no_rows(spark):
    docs = spark.createDataFrame([(None, None, "", "", ""), (1, "same", "", "", ""), (1, "same", "", "", "")], SCHEMA)
    got = shard_documents(docs).collect()
    assert len(got) == 3 and len({(r.shard, r.slot) for r in got}) == 3
    assert len({r.shard for r in got if r.document.doc_id == 1}) == 1
    assert shard_documents(docs.limit(0)).count() == 0


def test_documents_arrive_with_their_text(spark, odd):
    want = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    got = document_shards(spark, odd).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {d: (len(t) + 16, zlib.crc32(t)) for d, t in want.items()}
