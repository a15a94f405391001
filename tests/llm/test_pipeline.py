"""The whole pipeline over odd rows and an empty table."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def run(spark, root, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(0, 40, 2)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    return corpus_pipeline.run(spark, root).collect()


def test_odd_rows_pass_and_copies_go(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinrst", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)] + [None, ""]
    rows = [(i, t, "en", "web", len(t or ""), "x") for i, t in enumerate(texts)]
    rows += [rows[3], (100, texts[5], None, None, None, None), (None, "no id", "en", "web", 5, "x")]
    pieces = run(spark, scratch, rows)
    kept = {p.doc_id for p in pieces}
    assert 100 not in kept
    assert len(kept & set(range(40))) > 30
    assert None in kept


def test_rows_with_one_id_or_none_keep_their_texts(spark, scratch):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("aeinrst", k=5)) for _ in range(60)) for _ in range(6)]
    rows = [(doc_id, t, "en", "web", len(t), "x") for doc_id, t in zip((1, 1, 2, None, None, 3), texts)]
    docs = spark.createDataFrame(rows + rows[:1] + rows[3:4], DOCS)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(rows, DOCS).collect()))
    mixed = corpus_pipeline.mix_to_weights(spark, kept, scratch)  # a lone source is taken one and a half times
    assert mixed.columns == kept.columns
    assert {(r.doc_id, r.text) for r in mixed.collect()} == {row[:2] for row in rows}


def test_rows_sharing_an_id_are_judged_one_by_one(spark, scratch):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinrst", k=5)) for _ in range(200)]
    write = lambda: " ".join(rng.choices(words, k=80))
    noise = "".join(rng.choices("#{}%$@!;=<>|~^", k=600))  # made up to look like nothing that is trusted
    good, copied = write(), write()
    names = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, document string, data string, spans string"
    own = ("s", 1, "h", "d", "x", "y")
    rows = [(i, write(), "en", *own) for i in range(40)]
    odd = [(900, good, "en", *own), (900, noise, "en", *own), (901, copied, "en", *own), (950, copied, "en", *own), (950, write(), "en", *own)]
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame(rows + odd, names)
    kept = corpus_pipeline.keep_good_text(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.text for r in kept.where("doc_id = 900").collect()} == {good}
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, scratch)
    assert once.columns == docs.columns and {tuple(r) for r in once.where("doc_id > 900").collect()} == {odd[2], odd[4]}
    cut = corpus_pipeline.remove_repeated_passages(spark, once, scratch)
    assert {tuple(r)[5:] for r in cut.collect()} == {own[2:]} and cut.columns == docs.columns


def test_empty_table(spark, scratch):
    assert run(spark, scratch, []) == []
