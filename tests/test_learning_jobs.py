"""The local classifier on held-out tickets, and topics that were planted."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest

from triagekit.operators.text_classifier import apply_classifier, train_classifier
from triagekit.operators.topics import find_topics
from triagekit.plans import learning_jobs as ln

CURRENT = """SELECT * FROM (SELECT * FROM '{root}/tickets.parquet'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC) = 1) WHERE regexp_matches(text, '\\S')"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_later_tickets_are_classified_by_earlier_ones(spark, request, tables):
    root = request.getfixturevalue(tables)
    rows = duckdb.sql(f"""SELECT ticket_id, category_2, opened_at < '2026-06-01' FROM ({CURRENT.format(root=root)})
                          WHERE category_2 IN (SELECT reporting_label FROM '{root}/crosswalk.parquet')""").fetchall()
    classes = Counter(label for _, label, earlier in rows if earlier)
    got = ln.local_classifier(spark, root).collect()
    assert {r.ticket_id: r.category_2 for r in got} == {t: label for t, label, earlier in rows if not earlier}
    assert all(r.predicted in classes and 0 <= r.score <= 1 and r.match == (r.predicted == r.category_2) for r in got)
    if sum(classes.values()) >= 1000:
        usual = classes.most_common(1)[0][0]
        assert sum(r.match for r in got) >= 2 * sum(r.category_2 == usual for r in got)


def test_stored_classifier_reads_texts_alone(spark, scratch):
    rows = [("late courier waiting", "late"), ("courier still late", "late"), ("cold coffee taste", "taste")]
    train_classifier(spark.createDataFrame(rows, "text STRING, label STRING"), "label", f"{scratch}/model")
    later = spark.createDataFrame([(1, "the COURIER, late"), (2, "coffee: cold"), (3, ""), (4, "the COURIER, late")], "id INT, text STRING")
    got = {r.id: (r.predicted, r.score) for r in apply_classifier(later, f"{scratch}/model").collect()}
    assert (got[1][0], got[2][0]) == ("late", "taste") and got[1] == got[4] and got[3][0] == "late"


def test_planted_topics_are_found_again(spark):
    rng = random.Random(5)
    planted = {"parking": "parking garage ticket barrier entrance", "allergy": "allergy nuts label ingredients milk",
               "music": "music loud volume speakers playlist"}
    filler = [f"word{c}{d}" for c in "abcdefgh" for d in "klmnopqr"]
    rows, truth = [], {}
    for i in range(300):
        truth[i] = rng.choice(list(planted))
        rows.append((i, " ".join(rng.sample(planted[truth[i]].split(), 4) + rng.choices(filler, k=6))))
    texts = spark.createDataFrame([*rows, (900, ""), (901, None)], "id INT, text STRING")
    named, grouped = find_topics(texts, "id", topics=3)
    terms = {r.topic: r.terms for r in named.collect()}
    topic = {r.id: r.topic for r in grouped.collect()}
    assert set(topic) == set(truth)
    for name, told in planted.items():
        home = Counter(topic[i] for i in truth if truth[i] == name).most_common(1)[0]
        assert home[1] >= 0.95 * sum(t == name for t in truth.values()) and set(terms[home[0]][:5]) == set(told.split())
    again = find_topics(texts.repartition(7), "id", topics=3)
    assert {r.topic: r.terms for r in again[0].collect()} == terms and {r.id: r.topic for r in again[1].collect()} == topic
    assert find_topics(texts.limit(0), "id", topics=3)[1].count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_topics_cover_tickets_with_unknown_labels(spark, request, tables):
    root = request.getfixturevalue(tables)
    labels = Counter(label for (label,) in duckdb.sql(f"""SELECT category_2 FROM ({CURRENT.format(root=root)})
        WHERE category_2 NOT IN (SELECT reporting_label FROM '{root}/crosswalk.parquet')""").fetchall())
    got = ln.discover_topics(spark, root).collect()
    found = Counter()
    for r in got:
        assert r.terms and len(r.examples) == min(3, r.tickets) and sum(x.tickets for x in r.labels) == r.tickets
        found.update({x.label: x.tickets for x in r.labels})
    assert found <= labels and sum(found.values()) >= 0.95 * sum(labels.values())
    assert got == ln.discover_topics(spark, root).collect()
