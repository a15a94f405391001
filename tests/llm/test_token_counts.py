"""Token counts must equal those of the library that owns the vocabulary."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from triagekit.llm import token_counts

# Odd texts made up for the test.
ODD = ["", " ", "  a  b ", "a", "aaaaaaaaaaaaaaaaa", "hello world", "▁ ▁▁x", "\n\n\tq\x00z", "Ａ①ﬁ é é", "👍🏽 ok👍", "<s> a</s><unk> <0x41>",
       "執筆中の本ゼロ梦", "1234567890 12.5%", "x" * 3000, "lalalala" * 400, " " * 500, "--------====" * 50, "ananas banana" * 9]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def test_counts_equal_the_library(model_path, library):
    rng = random.Random(5)
    letters = ["a", "e", "n", "t", "h", " ", "  ", "th", "er", "ing", "é", "ß", "0", "9", ".", "\n", "日", "👍", "▁", "ll", "-"]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices("aenth", k=400)) for _ in range(50)]
    with open(model_path, "rb") as file:
        counter = token_counts.PieceCounter(file.read())
    assert counter.count(texts) == [len(ids) for ids in library.encode(texts)]


def test_null_texts_repeated_rows_and_extra_columns(spark, model_path, library):
    rows = [(1, "some text", 7), (1, "some text", 7), (2, None, 7), (3, "", 7), (4, "word " * 5000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, model_path).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [
        (i, len((t or "").encode()), n := len(library.encode(t or "")), n > 4096) for i, t, _ in rows]
    assert token_counts.count_tokens(docs.limit(0), model_path).count() == 0


def test_whole_table(spark, data_dir, library):
    root = os.path.join(data_dir, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, root).collect()}
    assert got == {i: len(library.encode(t)) for i, t in texts.items()}


def test_remembered_words_are_bounded_by_their_size():
    from triagekit.llm.wordcache import WordCache

    cache = WordCache(10_000)
    for i in range(100):
        words = {f"{i}-{n}" + "x" * 300: n for n in range(10)}  # texts without spaces are one word each
        cache.make_room(words)
        cache.update(words)
        assert sum(map(len, cache)) <= 10_000 and all(cache[w] == n for w, n in words.items())
