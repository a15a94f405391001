"""Token counts of a sentencepiece byte-pair vocabulary, computed on arrays.

Merging never crosses from a word into the white space after it, because no
piece of such a vocabulary holds white space behind other characters. A text
is therefore counted word by word: words not seen before are collected and
merged together as one ragged array, in which every word applies its
best-ranked pair in each step until no word has a pair left.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, read
from triagekit.llm.wordcache import WordCache

TOKEN_LIMIT = 4096
# Characters of the words whose counts a worker remembers; beyond it, the memory starts anew.
REMEMBERED_CHARACTERS = 10_000_000
_NONE = np.iinfo(np.int32).max
_SPACED = re.compile(" *[^ ]+| +")


class PieceCounter:
    """Counts the tokens of texts as sentencepiece does, without its encoder.

    ``model`` holds the bytes of a byte-pair model with byte fallback, a space
    put in front of the text and no other normalization; other models are
    refused.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = [processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
                   for i in range(processor.vocab_size())]
        pieces = {processor.id_to_piece(i): -processor.get_score(i) for i in range(len(special)) if not special[i]}
        if any("▁" in piece.lstrip("▁") for piece in pieces) or processor.normalize("Ａ  b ") != "▁Ａ▁▁b▁":
            raise ValueError("the vocabulary must keep white space at the start of pieces and text unchanged")
        symbols = dict.fromkeys([*pieces, *(c for piece in pieces for c in piece)])
        self.ids = {s: i for i, s in enumerate(symbols)}
        self.size = np.array([1 if s in pieces else len(s.encode()) for s in symbols] or [0])
        rank = {score: i for i, score in enumerate(sorted(set(pieces.values())))}
        pairs = {}
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank[score], self.ids[piece])
        keys = np.array(sorted(pairs), np.int64)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.ranks = np.array([pairs[k][0] for k in keys.tolist()] + [_NONE], np.int32)
        self.merged = np.array([pairs[k][1] for k in keys.tolist()] + [0], np.int64)
        self.by_point = np.full(0x110000, -1, np.int32)
        for s, i in self.ids.items():
            if len(s) == 1:
                self.by_point[ord(s)] = i
        self.known = WordCache(REMEMBERED_CHARACTERS, blank=0)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; pairs that do not merge have the rank ``_NONE``."""
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        hit = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(hit, self.ranks[at], _NONE), self.merged[at]

    def merge(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; spaces are written as U+2581."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words)
        # Characters outside the vocabulary stand for themselves as bytes and never merge.
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbol = self.by_point[points].astype(np.int64)
        as_bytes = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        total = np.zeros(len(words), np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        unknown = symbol < 0
        np.add.at(total, word[unknown], as_bytes[unknown])
        rank, into = np.full(len(symbol), _NONE, np.int32), np.zeros(len(symbol), np.int64)
        if len(symbol) > 1:
            rank[:-1], into[:-1] = self._pairs(symbol[:-1], symbol[1:])
            rank[:-1][word[:-1] != word[1:]] = _NONE
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(rank, first)
            counts = np.diff(np.r_[first, len(word)])
            done = best == _NONE
            if done.any():  # words without a pair left leave the arrays
                ended = np.repeat(done, counts)
                at = ended & (symbol >= 0)
                np.add.at(total, word[at], self.size[symbol[at]])
                symbol, word, rank, into = (x[~ended] for x in (symbol, word, rank, into))
                best, counts = best[~done], counts[~done]
                if not len(symbol):
                    break
            chosen = self._chosen(symbol, word, rank, into, np.repeat(best, counts))
            symbol[chosen] = into[chosen]
            keep = np.ones(len(symbol), bool)
            keep[chosen + 1] = False
            place = np.cumsum(keep) - 1
            symbol, word, rank, into = (x[keep] for x in (symbol, word, rank, into))
            at = place[chosen]
            fresh = np.r_[at, at[at > 0] - 1]
            rank[fresh] = _NONE
            fresh = fresh[fresh < len(symbol) - 1]
            fresh = fresh[word[fresh] == word[fresh + 1]]
            rank[fresh], into[fresh] = self._pairs(symbol[fresh], symbol[fresh + 1])
        return total

    def _chosen(self, symbol, word, rank, into, best) -> np.ndarray:
        """Positions whose pair merges in this step: each word's best pair.

        The leftmost occurrence always merges. Its repeats merge in the same
        step only if no neighbour they get on the way would have come first,
        so the outcome equals merging one pair at a time.
        """
        at = np.flatnonzero(rank == best)
        head = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if head.all():
            return at
        start = np.maximum.accumulate(np.where(np.r_[True, (at[1:] != at[:-1] + 1) | head[1:]], np.arange(len(at)), 0))
        free = (np.arange(len(at)) - start) % 2 == 0  # in a run of overlapping pairs, every other one
        leader = np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))
        same = into[at] == into[at[leader]]
        whole = np.minimum.reduceat(same, np.flatnonzero(head))
        at, head = at[free], head[free]
        made, last = into[at], len(symbol) - 1
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, last)
        joined = np.r_[False, at[1:] == at[:-1] + 2]
        left = np.where(joined, made, symbol[before])
        early = np.minimum(
            np.where((at > 0) & (word[before] == word[at]), self._pairs(left, made)[0], _NONE),
            np.where((at + 2 <= last) & (word[after] == word[at]), self._pairs(made, symbol[after])[0], _NONE)) <= best[at]
        safe = whole & ~np.maximum.reduceat(early, np.flatnonzero(head))
        return at[head | safe[np.cumsum(head) - 1]]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        known, counts, pending = self.known, [], []
        for text in texts:
            text = text.replace("▁", " ")
            words = text.split(" ") if text else []
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                words = [w[1:] for w in _SPACED.findall(" " + text)]
            counts.append(sum(map(known.__getitem__, words)))
            if known.missed:
                pending.append((len(counts) - 1, known.missed))
                known.missed = []
        new = list({w for _, words in pending for w in words})
        merged = {}
        for part in range(0, len(new), 100_000):
            words = new[part : part + 100_000]
            merged.update(zip(words, self.merge(["▁" + w.replace(" ", "▁") for w in words]).tolist()))
        for at, words in pending:
            counts[at] += sum(map(merged.__getitem__, words))
        known.make_room(merged)
        known.update(merged)
        return counts


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Bytes and tokens of each text of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``,
    whether there are more than ``limit`` tokens. Null texts count as empty,
    which has no tokens; repeated rows are each returned. The driver reads the
    model file and sends its bytes (under a few MB) to the workers.
    """
    prepare(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        counter = _counter(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                counts = counter.count([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
