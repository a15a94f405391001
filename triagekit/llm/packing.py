"""Packing of tokenized documents into fixed-length training sequences.

Documents are cut so that their pieces fall into classes of equal length, and
a sequence takes pieces of one class only: as many as fit, which is a fixed
number. Workers fill sequences on their own, without seeing each other's
pieces, and hand on only the few pieces of sequences they could not fill.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, read, staged
from triagekit.llm.wordcache import WordCache

SEQUENCE_TOKENS = 1024
# Remainders shorter than this are not cut further.
SHORTEST_CUT = 16
END_OF_DOCUMENT = 0
# Characters of the words whose ids a worker remembers; beyond it, the memory starts anew.
REMEMBERED_CHARACTERS = 7_000_000
# Pieces left over by all workers that one task may finish.
LAST_TASK_PIECES = 1_000_000

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class ByteLevelEncoder:
    """Encodes texts as a byte-level BPE tokenizer file does, remembering the ids of words.

    The split rule always ends a token before a single space or line break
    between two other characters, so such parts are encoded once and joined.
    Texts with any other white space, or with one of the tokenizer's added
    tokens, go through the tokenizer whole. New words are encoded by tiktoken
    with the file's own vocabulary, which gives the same ids several times faster.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # The vocabulary writes bytes as characters: printable Latin-1 as itself, the rest from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in self.tokenizer.get_vocab(False).items()
                 if token not in self.added}
        self.words = tiktoken.Encoding("words", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.begins = np.zeros(max(ranks.values()) + 1, bool)
        self.begins[[i for token, i in ranks.items() if token[:1] in b" \n"]] = True
        self.first, self.later = WordCache(REMEMBERED_CHARACTERS), WordCache(REMEMBERED_CHARACTERS)

    def _ids(self, words: set[str], space: str) -> dict[str, bytes | bool]:
        """The ids of each word; False for words that do not stand alone."""
        found = dict.fromkeys(words, False)
        plain = [w for w in words if (core := w[1:] if w[:1] == "\n" else w) and not core[0].isspace()
                 and not core[-1].isspace() and not any(token in w for token in self.added)]
        texts = [w if w[0] == "\n" else space + w for w in plain]
        if not space:
            found.update((w, np.array(self.words.encode_ordinary(t), "<u4").tobytes()) for w, t in zip(plain, texts))
            return found
        for at in range(0, len(plain), 20_000):  # many words as one text, cut where a word begins
            ids = np.array(self.words.encode_ordinary("".join(texts[at : at + 20_000])), "<u4")
            starts, body = (np.flatnonzero(self.begins[ids]) * 4).tolist(), ids.tobytes()
            found.update(zip(plain[at : at + 20_000], [body[i:j] for i, j in zip(starts, [*starts[1:], len(body)])], strict=True))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [t.replace("\n", " \n").split(" ") for t in texts]
        parts, partial = [], []
        for words in split:
            before = len(self.later.missed)
            parts.append([self.first[words[0]], *map(self.later.__getitem__, words[1:])])
            partial.append(len(self.later.missed) > before)
        fresh = []
        for cache, space in ((self.first, ""), (self.later, " ")):
            fresh.append(self._ids(set(cache.missed), space))
            cache.missed = []
            cache.make_room(fresh[-1])
            cache.update(fresh[-1])
        out = []
        for text, words, ids, new in zip(texts, split, parts, partial):
            if ids[0] is None:
                ids[0] = fresh[0][words[0]]
            if new:
                ids = [ids[0], *(fresh[1][w] if i is None else i for w, i in zip(words[1:], ids[1:]))]
            try:
                out.append(b"".join(ids))
            except TypeError:  # some word does not stand alone
                out.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
        return out


@lru_cache(maxsize=1)
def _encoder(tokenizer: bytes) -> ByteLevelEncoder:
    return ByteLevelEncoder(tokenizer)


def cut_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of a document's pieces, in order: full sequences, then halves, quarters and so on, then the rest."""
    lengths = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while rest >= SHORTEST_CUT:
        if rest >= size:
            lengths.append(size)
            rest -= size
        size //= 2
    return lengths + [rest] * (rest > 0)


class _Worker:
    """Fills sequences of equal pieces; ``number`` keeps sequence ids apart between workers."""

    def __init__(self, number: int, capacity: int):
        self.next, self.capacity = number << 32, capacity
        self.open: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, piece: tuple) -> None:
        length = piece[2]
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) == self.capacity // length:
            self._close(waiting)
            waiting.clear()

    def _close(self, pieces: list[tuple]) -> None:
        self.rows += [(*p, self.next, i * p[2]) for i, p in enumerate(pieces)]
        self.next += 1

    def finish(self, last: bool) -> None:
        """Hand on the pieces of unfilled sequences, or close them.

        Pieces whose length divides the capacity close in powers of two, and such sequences need no padding.
        """
        for length, waiting in self.open.items():
            if not last:
                self.rows += [(*p, None, None) for p in waiting]
                continue
            while waiting:
                take = 1 << (len(waiting).bit_length() - 1) if self.capacity % length == 0 else len(waiting)
                self._close(waiting[:take])
                waiting = waiting[take:]

    def batch(self, schema: pa.Schema) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        columns = zip(*rows) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _schema(doc_id: pa.DataType) -> pa.Schema:
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return pa.schema([("doc_id", doc_id), *((n, pa.int64()) for n in names)])


def _number(round_no: int) -> int:
    from pyspark import TaskContext

    return round_no << 25 | TaskContext.get().partitionId()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the texts of ``docs(doc_id, text)`` into sequences of at most ``capacity`` tokens.

    A document is its text's ids and a final 0; null and empty texts are that 0
    alone. ``capacity`` is a power of two. Returns one row per piece: ``doc_id``,
    ``start`` (position in the document), ``length``, ``ids_crc32`` of its ids as
    little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. Repeated rows are packed as documents of their own. The
    driver sends the tokenizer file's bytes (a few MB) to the workers.
    """
    if capacity & (capacity - 1) or capacity < SHORTEST_CUT:
        raise ValueError("capacity must be a power of two")
    spark = docs.sparkSession
    prepare(spark)
    with open(tokenizer_path, "rb") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches):
        encoder, worker, schema = _encoder(tokenizer.value), _Worker(_number(0), capacity), None
        for batch in batches:
            schema = schema or _schema(batch.schema.field(0).type)
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids, start = ids + end, 0
                    for length in cut_lengths(len(ids) // 4, capacity):
                        crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                        worker.add((doc_id, start, length, crc, len(ids) // 4))
                        start += length
                yield worker.batch(schema)
        if schema:
            worker.finish(last=False)
            yield worker.batch(schema)

    def refill(round_no: int, last: bool):
        def run(batches):
            worker, schema = _Worker(_number(round_no), capacity), None
            for batch in batches:
                schema = schema or _schema(batch.schema.field(0).type)
                for piece in zip(*(c.to_pylist() for c in batch.columns[:5])):
                    worker.add(piece)
                yield worker.batch(schema)
            if schema:
                worker.finish(last)
                yield worker.batch(schema)

        return run

    ddl = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    packed = staged(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, ddl), "packing")
    filled, rest, round_no = packed.where("sequence_id IS NOT NULL"), packed.where("sequence_id IS NULL"), 1
    while (left := rest.count()) > LAST_TASK_PIECES:
        packed = staged(rest.repartition(-(-left // LAST_TASK_PIECES), "doc_id", "start").mapInArrow(
            refill(round_no, False), ddl), "packing")
        filled, rest = filled.union(packed.where("sequence_id IS NOT NULL")), packed.where("sequence_id IS NULL")
        round_no += 1
    rest = rest.repartition(1).sortWithinPartitions("doc_id", "start")
    return filled.union(rest.mapInArrow(refill(round_no, True), ddl))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
