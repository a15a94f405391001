"""Packed pieces must give back every document's ids."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from triagekit.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length string, start int"
# Odd texts made up for the test.
ODD = [None, "", " ", "a  b", "\n\n x\n", "don't\tstop\r\n", "<|endoftext|> end", "é ß　漢字 👍🏽", "x" * 5000, "1,000.5% -- ok"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def encoded(tokenizer, text):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def some_texts():
    rng = random.Random(6)
    words = ["The", "quick", "fox's", "12", "été", "x-y", "\n", " ", "(so)", "no.", "\t", " ", "Ünder_score"]
    return ODD + [" ".join(rng.choices(words, k=rng.choice([1, 5, 90, 700, 3000]))) for _ in range(300)]


def test_encoder_equals_the_library(tokenizer):
    with open(PATH, "rb") as file:
        encoder = packing.ByteLevelEncoder(file.read())
    texts = [t or "" for t in some_texts()]
    for _ in range(2):  # the second time with remembered words
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
            encoded(tokenizer, t)[:-1].tolist() for t in texts]


def test_every_id_lies_in_one_piece(spark, monkeypatch, tokenizer):
    monkeypatch.setattr(packing, "LAST_TASK_PIECES", 4000)  # the short texts need a second round of workers
    texts = some_texts() + ["a"] * 6000
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(16)
    rows = packing.pack_documents(docs, PATH).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = encoded(tokenizer, text), 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (1, "a b", "x", 1), (None, "c", "x", 1)], SCHEMA)
    assert packing.pack_documents(docs, PATH).count() == 3
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
    with pytest.raises(ValueError, match="power of two"):
        packing.pack_documents(docs, PATH, capacity=1000)
