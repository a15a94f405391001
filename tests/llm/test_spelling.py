"""Spelling variants against trying every change of every word."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from triagekit.llm.spelling import document_words, group_spellings, near_words


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, least_letters=7, least_count=2, factor=10):
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_letters and c >= least_count}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None
    result = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None)
    return result


def occurrences(seed: int):
    """Few letters, so that most words have neighbours, at counts that form chains."""
    rng = random.Random(seed)
    words = []
    for _ in range(150):
        word = "".join(rng.choices("abzéÿ", k=rng.randint(6, 10)))
        for count in (400, 38, 3):
            words += [word] * rng.choice([1, count])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "zz", "ÿ"]) + word[at + 1:]
    return words + ["aaaaaaa"] * 30 + ["aaaaaaaa"] * 3 + ["aaaaaaaaa"] * 300


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_variants_equal_comparing_all_words(spark, seed):
    words = occurrences(seed)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)] + [(None, 0), ("", 0)], "word string, n int")
    got = group_spellings(table).collect()
    want = expected(words)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want
    assert len(got) == len(want) and any(v[1] != (v[0] or w) for w, v in want.items())  # some chains have two steps


def test_very_long_words(spark):
    long = "ab" * 20_000
    counted = spark.createDataFrame([(long, 9), (long[:-1], 1), ("x" + long, 2), (long + "ab", 1)], "word string, n long")
    got = {r.word: (r.n_near, r.best and r.best.n) for r in near_words(counted).collect()}
    assert got == {long: (2, 2), long[:-1]: (1, 9), "x" + long: (1, 9), long + "ab": (0, None)}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Ein ÄPFEL-baum, it's 3xĀy"), (None, "A"), (2, None), (3, "")], "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in document_words(docs).collect()]
    assert got == [(1, w) for w in ["ein", "Äpfel", "baum", "it", "s", "x", "y"]] + [(None, "a")]


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
