"""Targets against sharing the excess step by step, and the words that a mix takes."""

from __future__ import annotations

import random
import re

import pytest

from triagekit.llm.mixing import mix_sources

SCHEMA = "doc_id long, source string, text string, size string, key string, target string"


def shared_out(sizes):
    """Targets of the sources: above twice a source's size, the excess goes to the others by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, [5, 2, 1] * len(names)))
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [n for n in names if n not in full]
        total = sum(weight[n] for n in rest)
        target = {n: left * weight[n] / total for n in rest}
        over = [n for n in rest if target[n] > 2 * sizes[n]]
        if not over:
            return full | target
        full |= {n: 2 * sizes[n] for n in over}
        left -= sum(2 * sizes[n] for n in over)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sources_reach_their_targets(spark, seed):
    rng = random.Random(seed)
    sources = rng.choices(["web", "news", "Book", "é", None, ""], [60, 5, 10, 2, 3, 1], k=800)
    texts = [rng.choice([None, "", " \t", "a b c\nd " * rng.randint(1, 60)]) for _ in sources]
    rows = [(i, s, t, "x", "y", "z") for i, (s, t) in enumerate(zip(sources, texts))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    size = {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in enumerate(texts)}
    by_source = {}
    for i, source in enumerate(sources):
        by_source[source] = by_source.get(source, 0) + size[i]
    targets = shared_out(by_source)
    taken = dict.fromkeys(by_source, 0)
    for i, source in enumerate(sources):
        assert (got[i]["size"], got[i].source_size) == (size[i], by_source[source])
        assert got[i].target == pytest.approx(targets[source])
        assert 0 <= got[i].taken <= 2 * size[i]
        taken[source] += got[i].taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in taken)
    again = {r.doc_id: r for r in mix_sources(docs.repartition(7)).collect()}
    assert again == got


def test_empty_tables_and_texts(spark):
    docs = spark.createDataFrame([(1, "a", None, "x", "y", "z"), (None, None, "", "x", "y", "z")], SCHEMA)
    assert [(r["size"], r.taken, r.copies) for r in mix_sources(docs).collect()] == [(0, 0, 0)] * 2
    assert mix_sources(docs.limit(0)).count() == 0
