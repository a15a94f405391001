"""Quality and toxicity on held-out and odd texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm import quality_model, toxicity

DOCS = "doc_id long, text string, lang string, threshold string, toxic string"
WORDS = ["water", "river", "stone", "garden", "morning", "letter", "window", "summer", "quiet", "answer"]


def plain_costs(learned, asked):
    """Interpolated Kneser-Ney over four characters with three discounts, from dictionaries."""
    grams = [t for text in learned for t in zip(*(("\0\0\0" + text + "\x03")[i:] for i in range(4)))]
    counts, levels = Counter("".join(g) for g in grams), []
    for order in range(4, 0, -1):
        seen = Counter(counts.values())
        share = seen[1] / (seen[1] + 2 * seen[2]) if seen[1] and seen[2] else 0.5
        cut = [min(max(k - (k + 1) * share * seen[k + 1] / max(1, seen[k]), 0.1 * k), 0.9 * k) for k in (1, 2, 3)]
        total, rest = Counter(), Counter()
        for gram, n in counts.items():
            total[gram[:-1]] += n
            rest[gram[:-1]] += cut[min(n, 3) - 1]
        levels.insert(0, (counts, cut, total, rest))
        counts = Counter(gram[1:] for gram in counts)
    found = []
    for text in asked:
        costs = []
        for gram in zip(*(("\0\0\0" + text + "\x03")[i:] for i in range(4))):
            chance = 1 / (len(levels[0][0]) + 1)
            for order, (counts, cut, total, rest) in enumerate(levels, 1):
                part = "".join(gram)[4 - order :]
                n, all_n = counts[part], total[part[:-1]]
                if all_n:
                    chance = (n - cut[min(n, 3) - 1] if n else 0) / all_n + rest[part[:-1]] / all_n * chance
            costs.append(-math.log(chance))
        found.append(math.exp(sum(costs) / len(costs)))
    return found


def test_perplexity_equals_plain_counts(spark):
    rng = random.Random(3)
    learned = [" ".join(rng.choices(WORDS, k=8)) for _ in range(60)]
    asked = [*learned[:3], "", "zzz qqq", "é👍 stone", "river " * 300]
    counts = quality_model.count_sequences(spark.createDataFrame([(t,) for t in learned], "text string"))
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(asked)], "doc_id long, lang string, text string")
    got = {r.doc_id: r.perplexity for r in quality_model.perplexities(docs, counts).collect()}
    want = plain_costs(learned, [t.encode("utf-16-le").decode("utf-16-le", "surrogatepass") for t in asked])
    for i, text in enumerate(asked):
        if "👍" not in text:  # the plain version counts it as one character, not as two units
            assert got[i] == pytest.approx(want[i])


def test_every_trusted_text_counts(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, "en", " ".join(rng.choices(WORDS, k=9))) for i in range(200)], "doc_id long, lang string, text string")
    few, many = (spark.range(n).selectExpr("id AS doc_id", "1 AS quality") for n in (200, 4_000_000))
    few, many = (sorted(quality_model.judge_quality(docs, labels).collect()) for labels in (few, many))
    assert [tuple(r) for r in many] == [pytest.approx(tuple(r)) for r in few]


def test_noise_is_rejected_and_good_text_kept(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        noise = i % 10 == 0
        text = "".join(rng.choices("qxzjkvw0#~", k=300)) if noise else " ".join(rng.choices(WORDS, k=rng.randint(20, 60)))
        rows.append((i, text, "en", "x", "y"))
        if i % 2:
            labels.append((i, 1, 0))
    rows += [(1000, None, "en", "x", "y"), (1001, "", None, "x", "y"), (None, "river stone", "en", "x", "y"), rows[1]]
    docs, labelled = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels + [(None, None, None)], "doc_id long, quality int, toxic int")
    got = quality_model.judge_quality(docs, labelled).collect()
    assert len(got) == len(rows)
    judged = {r.doc_id: r.accepted for r in got}
    assert all(judged[i] == (i % 10 != 0) for i in range(600))
    assert judged[1000] and judged[1001] and judged[None]
    assert quality_model.judge_quality(docs, labelled.limit(0)).where("NOT accepted").count() == 0
    assert quality_model.judge_quality(docs.limit(0), labelled).count() == 0


def test_expected_severity_rises_with_the_grade():
    rng = np.random.default_rng(5)
    grades = rng.integers(0, 4, 2000)
    examples = [[int(f) for f in range(12) if rng.random() < 0.1 + 0.25 * g * (f < 6)] for g in grades]
    model = toxicity.fit_severity(examples[:1500], grades[:1500])
    assert (np.diff(model.thresholds) > 0).all()
    scores = np.array([sum(model.weights[f] for f in e) for e in examples[1500:]])
    expected = model.at_least(scores).sum(axis=1)
    means = [expected[grades[1500:] == g].mean() for g in range(4)]
    assert means == sorted(means)
    assert np.abs(expected - grades[1500:]).mean() < 0.6


def test_held_out_toxic_documents_are_found(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.where("toxic IS NOT NULL").dropDuplicates(["doc_id"])
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(4)) == 0
    model = toxicity.train(docs, labels.where(~held_out))
    judged = toxicity.score_severity(docs, model).join(labels.where(held_out).select("doc_id", F.col("toxic").alias("truth")), "doc_id")
    right = judged.selectExpr("count_if(truth > 0 AND toxic) AS hit", "count_if(truth > 0) AS bad",
                              "count_if(truth = 0 AND toxic) AS wrong", "count(*) AS n").first()
    assert right.hit >= 0.85 * right.bad  # about a tenth of the toxic labels are on junk text without any toxic word
    assert right.wrong <= 0.01 * right.n


def test_telling_features_stay_in_their_example(spark):
    examples = spark.createDataFrame([(True, [1, 2, 3]), (False, [2]), (False, [4]), (False, [])], "toxic boolean, features array<long>")
    held = toxicity.telling_features(examples, frozenset([2, 3]))
    assert sorted(map(tuple, held.collect())) == [(False, []), (False, []), (False, [2]), (True, [2, 3])]
    plan = held._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan  # no row for each feature of each example


def test_odd_rows_have_a_severity(spark):
    docs = spark.createDataFrame([(1, None, "en", "x", "y"), (None, "", None, "x", "y"), (1, None, "en", "x", "y")], DOCS)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.score_severity(docs, toxicity.train(docs, labels))
    assert [(r.grade, r.toxic) for r in scored.collect()] == [(0, False)] * 3
    assert toxicity.score_severity(docs.limit(0), toxicity.train(docs.limit(0), labels)).count() == 0
