"""Vector groups and neighbours against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from triagekit.llm.vector_dedup import near_duplicate_vectors
from triagekit.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, copies string, cell string"
# Vectors that take no part, made up for the test.
UNUSABLE = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15]


def clustered(n: int, seed: int = 1) -> np.ndarray:
    """Small clusters, some loose vectors, and one vector that makes up a third of the rows."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((n // 8, 16))
    rows = centres[random.integers(0, len(centres), n)] + 0.25 * random.standard_normal((n, 16))
    rows[: n // 3] = centres[0]
    return rows.astype("f4")


def table(spark, rows):
    data = [(i, [float(x) for x in row], "x", "y") for i, row in enumerate(rows)]
    return spark.createDataFrame(data + [(-1 - i, v, "x", "y") for i, v in enumerate(UNUSABLE)], SCHEMA)


def cosines(rows):
    rows = rows.astype("f8")
    rows = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows @ rows.T


def test_groups_equal_all_pairs(spark):
    rows = clustered(900)
    close = cosines(rows) >= 0.9
    label = np.arange(len(rows))
    while (lower := np.where(close, label, len(rows)).min(axis=1)).tolist() != label.tolist():
        label = lower
    want = {i: (int(close[i].sum()) - 1, int(label[i]), label[i] == i) for i in range(len(rows))}
    want |= {-1 - i: (0, -1 - i, True) for i in range(len(UNUSABLE))}
    got = near_duplicate_vectors(table(spark, rows)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert len(got) == len(want)


def test_neighbours_equal_all_pairs(spark):
    rows = clustered(900, seed=2)
    near = cosines(rows)
    np.fill_diagonal(near, -2)
    vectors = table(spark, rows)
    got = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    assert len(found) == len(got) == 18 * 5
    for query in range(0, 900, 50):
        best = np.sort(near[query])[::-1][:5]
        assert np.allclose([found[query, k][1] for k in range(1, 6)], best)
        if query < 300:  # equal vectors: the smaller ids come first
            assert [found[query, k][0] for k in range(1, 6)] == [i for i in range(6) if i != query][:5]


@pytest.mark.parametrize("equal", [0, 2000, 3000])
def test_most_neighbours_of_loose_vectors_are_found(spark, equal):
    rows = (np.random.default_rng(5).standard_normal((6000, 32)) + 0.7).astype("f4")
    rows[:equal] = 1  # amid the others, so that searches meet the copies early
    near = cosines(rows)
    np.fill_diagonal(near, -2)
    fifth = np.sort(near, axis=1)[:, -5]
    queries = [q for q in range(3000, 6000, 15) if not equal or fifth[q] > near[q, 0] + 1e-9]
    assert len(queries) > 100
    asked = spark.createDataFrame([(q,) for q in queries], "vec_id long")
    got = nearest_neighbours(table(spark, rows), asked).collect()
    assert sum(near[r.query_id, r.vec_id] >= fifth[r.query_id] - 1e-9 for r in got) >= 0.95 * 5 * len(queries)


def test_empty_and_unusable_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_neighbours(empty, empty).count() == 0
    unusable = table(spark, np.zeros((0, 16)))
    assert near_duplicate_vectors(unusable).where("kept AND n_links = 0").count() == len(UNUSABLE)
    assert nearest_neighbours(unusable, unusable).count() == 0


def test_vectors_of_other_lengths_meet_their_own_kind(spark):
    rows = [(i, [1.0, float(i % 2), 0.0], "", "") for i in range(6)] + [(i, [1.0, 0.1], "", "") for i in (10, 12)] + [(11, [0.5], "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    groups = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()}
    assert groups == {i: (2, i % 2) for i in range(6)} | {10: (1, 10), 12: (1, 10), 11: (0, 11)}
    near = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(vectors, vectors.where("vec_id >= 10"), neighbours=1).collect()}
    assert near == {(10, 1): 12, (12, 1): 10}


def test_links_survive_deep_trees(spark):
    """Pairs just above the similarity, in leaves far smaller than the table."""
    random = np.random.default_rng(6)
    rows = random.standard_normal((3000, 16))
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    aside = random.standard_normal((1500, 16))
    aside -= (aside * rows[:1500]).sum(axis=1, keepdims=True) * rows[:1500]
    aside /= np.sqrt((aside * aside).sum(axis=1, keepdims=True))
    rows[1500:] = 0.91 * rows[:1500] + np.sqrt(1 - 0.91**2) * aside
    close = cosines(rows.astype("f4")) >= 0.9
    want = int(close.sum()) - len(rows)
    got = near_duplicate_vectors(table(spark, rows.astype("f4")), trees=6, leaf_rows=200)
    found = sum(r.n_links for r in got.collect())
    assert 0.98 * want <= found <= want
