"""Vector codes against comparing every part with every codebook entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from triagekit.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def expected(vectors, parts=16, entries=64, rounds=2):
    """``vectors`` maps ids to (components, label)."""
    points = {i: [math.floor(256 * float(x)) for x in v] for i, (v, _) in vectors.items()}
    width = len(next(iter(points.values()))) // parts
    cut = {i: [tuple(p[k * width:(k + 1) * width]) for k in range(parts)] for i, p in points.items()}
    books = [[cut[i][k] for i in sorted(cut)[:entries]] for k in range(parts)]

    def nearest(k, part):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in books[k]]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        moved = []
        for k in range(parts):
            members = [[] for _ in books[k]]
            for part in cut.values():
                members[nearest(k, part[k])[0]].append(part[k])
            moved.append([tuple(sum(x) // len(m) for x in zip(*m)) if m else books[k][e] for e, m in enumerate(members)])
        books = moved
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {i: [nearest(k, part[k]) for k in range(parts)] for i, part in cut.items()}
    errors = {i: sum(d for _, d in f) for i, f in found.items()}
    by_label = {}
    for i, (_, label) in vectors.items():
        by_label[label] = by_label.get(label, 0) + errors[i]
    return {i: ("".join(f"{e:02x}" for e, _ in f), errors[i], by_label[vectors[i][1]], digest) for i, f in found.items()}


def codes(df):
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in df.collect()}


def table(spark, vectors, odd=()):
    rows = [(i, [float(x) for x in v], label, "x", "y") for i, (v, label) in vectors.items()]
    return spark.createDataFrame(rows + [(9000 + i, v, 1, "x", "y") for i, v in enumerate(odd)], SCHEMA)


def test_codes_equal_full_comparison(spark):
    random = np.random.default_rng(1)
    rows = (random.standard_normal((700, 48)) * random.choice([0.02, 0.3, 5], (700, 1))).astype("f4")
    rows[:200] = rows[0]  # copies, also among the first codebook entries
    vectors = {int(i): (rows[i], None if i % 5 == 0 else int(i % 3)) for i in random.permutation(700)}
    unusable = [None, [None] * 48, [float("nan")] * 48, [float("-inf")] + [0.0] * 47]
    assert codes(compress_vectors(table(spark, vectors, unusable))) == expected(vectors)


def test_nearest_entries_and_ties():
    random = np.random.default_rng(2)
    entries = random.integers(-9, 9, (64, 3)) * random.choice([1, 1000], (64, 1))
    points = np.concatenate([random.integers(-12, 12, (500, 3)), random.integers(-10**6, 10**6, (500, 3)), entries])
    every = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    index, distance = Codebook(entries).nearest(points)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_rows_other_lengths_and_no_rows(spark):
    few = {3: ([0.5] * 16, 1), 2: ([-0.25] * 16, None)}
    got = codes(compress_vectors(table(spark, few, [[1.0] * 20, []])))
    assert {i: got[i][0] for i in got} == {2: "00" * 16, 3: "01" * 16, 9000: "00" * 16, 9001: "00" * 16}
    assert all(row[1] == 0 for row in got.values()) and len({row[3] for row in got.values()}) == 3
    assert compress_vectors(table(spark, few).limit(0)).count() == 0
