"""Repeated passages against counting every 200-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from triagekit.llm import repeated_text
from triagekit.llm.suffixes import suffix_array


def plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        runs = int((np.diff(gone.astype(int)) == -1).sum())
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()


def texts_with_repeats():
    """Random words, made up for the test, with shared passages, edited copies and periodic text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé ß", k=rng.randint(2, 9))) for _ in range(3000)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = write(70), [None, "", "x" * 199, "short", "ab" * 700, "ab" * 300, "é" * 150, "q" * 5000]
    for i in range(60):
        texts.append(write(rng.randint(0, 200)) + (passage if i % 2 else passage[: 200 + i]) + write(rng.randint(0, 100)))
    for text in texts[20:40]:
        at = rng.randrange(len(text))
        texts.append(text[:at] + "EDIT" + text[at + 2 :])
    return texts + [texts[30], write(50) * 2, passage[:198]]


@pytest.mark.parametrize(("crowd", "chunk", "shard"), [(200, 1 << 20, 200_000), (3, 700, 5_000)])
def test_removal_equals_counting_all_strings(spark, monkeypatch, crowd, chunk, shard):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", chunk)
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeated_text, "SORTED_BYTES", shard // 20)
    texts = texts_with_repeats()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_text.remove_repeats(docs).collect()}
    assert got == dict(enumerate(plain(texts)))


def test_suffix_order_decides(spark, monkeypatch):
    """Without the order, differing stretches of shared anchors hold no repeats."""
    texts = texts_with_repeats()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = dict(enumerate(row[1] for row in plain(texts)))
    monkeypatch.setattr(repeated_text, "_sorted_spans", lambda pieces: spark.createDataFrame([], "row long, first long, last long"))
    got = {r.doc_id: r.n_removed for r in repeated_text.remove_repeats(docs).collect()}
    assert all(got[i] <= want[i] for i in want) and sum(got.values()) < 0.9 * sum(want.values())


def test_rows_travel_whole(spark):
    rows = [(1, "b" * 300, "d", 2, "s", None), (2, "short", None, 3, "t", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data string, n_bytes int, spans string, row string")
    got = repeated_text.remove_repeats(docs, with_rows=True).collect()
    assert sorted(tuple(r.document) for r in got) == rows and {r.doc_id: r.kept_text for r in got} == {1: "", 2: "short"}


def test_short_chunks_give_the_same_passages():
    text = random.Random(2).randbytes(5000)
    held = list(repeated_text._chunks([1], [text]))
    assert sum(len(p) - 199 for chunk in held for _, _, p in chunk) == 4801


def test_cut_characters_are_dropped(spark):
    shared = "é" * 50 + "".join(random.Random(3).choices("abcdefgh", k=200))
    docs = spark.createDataFrame([(1, "aé" + shared + "ü!"), (2, "b©" + shared + "ö?"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r.kept_text for r in repeated_text.remove_repeats(docs).collect()}
    assert got == {1: "a!", 2: "b?", None: ""}  # the characters around the passage share a byte with it


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order():
    rng = random.Random(1)
    for case in range(2000):
        text = [rng.randrange(rng.choice([1, 2, 3, 26])) for _ in range(rng.randint(0, 40))]
        text = (text[:7] * 9)[:40] if case % 3 == 0 else text
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
