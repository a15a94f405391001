"""Spelling variants: words one letter apart, and the common form that each belongs to.

Every beginning of a word is a node of a trie, and every ending one of a trie of
reversed words. Both are numbered, so a word with one position skipped, or cut
between two letters, is a pair of numbers: the node before and the node after.
Words that share the pair of a skipped position differ in that letter alone; a
skipped position that meets a cut is a letter more or less. So joining equal
pairs finds exactly the words one letter apart. No more words share a pair than
there are letters.
"""

from __future__ import annotations

import bisect
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, read, staged

LEAST_LETTERS = 7
LEAST_COUNT = 2
# How many times as often as a variant its form must occur.
FACTOR = 10
_RUN = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Numbers of the nodes within one range of words; the range's own number stands above them.
_RANGE_BITS = 40


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``docs(doc_id, text)``, with A to Z in lower case."""
    lower = F.translate("text", _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(_RUN), F.lit(0))).alias("word"))


class _Trie:
    """Numbers the nodes of words that come in sorted order, keeping only the last word's path."""

    def __init__(self, number: int = 0):
        self.number, self.word, self.path = number, "", [0]

    def add(self, word: str, shared: tuple[str, list[int]] = ("", [0])) -> list[int]:
        """The nodes of ``word``, from the root on. ``shared`` is the path of a word whose nodes are numbered elsewhere."""
        depth = len(os.path.commonprefix([self.word, word]))
        outside = len(os.path.commonprefix([shared[0], word]))
        path = self.path[:depth + 1] if depth >= outside else shared[1][:outside + 1]
        new = len(word) + 1 - len(path)
        path = path + list(range(self.number + 1, self.number + new + 1))
        self.number, self.word, self.path = self.number + new, word, path
        return path


def number_nodes(words: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give each row of ``words(word, ...)`` the numbers of its beginnings as ``nodes``, the empty one first.

    Equal beginnings have equal numbers wherever they occur. The words are sorted
    into ranges, each numbered by one task. A beginning that occurs in two ranges
    also begins the first word of the later one, so the nodes of those first words
    are numbered beforehand, alike in every task. ``at`` numbers the words
    themselves in code-point order; words must be distinct.
    """
    ranged = staged(words.repartitionByRange("word").withColumn("range", F.spark_partition_id()), "spelling")
    first = {row.range: row.word for row in ranged.groupBy("range").agg(F.min("word").alias("word")).collect()}
    ranges = sorted(first)

    def number(batches):
        trie, edges = _Trie(), []
        for r in ranges:
            edges.append((first[r], trie.add(first[r])))
        own, count = None, 0
        for batch in batches:
            nodes, places = [], []
            for r, word in zip(batch.column("range").to_pylist(), batch.column("word").to_pylist()):
                here = bisect.bisect_left(ranges, r)
                if r != own:
                    own, count, trie = r, 0, _Trie(here + 1 << _RANGE_BITS)
                    trie.word, trie.path = edges[here]
                nodes.append(trie.add(word, edges[here + 1] if here + 1 < len(edges) else ("", [0])))
                places.append((here << _RANGE_BITS) + count)
                count += 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("word", *carry)), pa.array(places, pa.int64()), pa.array(nodes, pa.list_(pa.int64()))],
                ["word", *carry, "at", "nodes"])

    kept = "".join(f"{c} {words.schema[c].dataType.simpleString()}, " for c in carry)
    return ranged.repartition("range").sortWithinPartitions("range", "word").mapInArrow(
        number, f"word string, {kept}at long, nodes array<long>")


def near_words(words: DataFrame) -> DataFrame:
    """Summarize, for each of the distinct ``words(word, n)``, the others that one inserted, deleted or replaced letter gives.

    Returns ``at`` (a number for the word), ``word``, ``n``, ``n_near`` (how many
    there are) and ``best``: ``at`` and ``n`` of the one with the largest ``n``,
    the first in code-point order if several have it.
    """
    forward = staged(number_nodes(words, ("n",)).withColumnRenamed("nodes", "before"), "spelling")
    backward = number_nodes(forward.select(F.reverse("word").alias("word"), F.col("at").alias("of")), ("of",))
    both = forward.join(backward.select(F.col("of").alias("at"), F.reverse("nodes").alias("after")), "at")
    length, letters = F.length("word"), F.split("word", "")
    cuts = F.transform(F.arrays_zip(F.col("before"), F.col("after")), lambda p: F.struct(
        p["before"].alias("before"), p["after"].alias("after"), F.lit(0).alias("kind")))
    # Skipping any letter of a run of equal ones gives the same word: only the last one counts as left out.
    skipping = F.arrays_zip(F.slice("before", 1, length).alias("before"), F.slice("after", 2, length).alias("after"),
                            letters.alias("letter"), F.slice(letters, 2, length).alias("next"))
    skips = F.transform(skipping, lambda p: F.struct(
        p["before"].alias("before"), p["after"].alias("after"), F.when(p["letter"] == p["next"], 1).otherwise(2).alias("kind")))
    spread = both.select("at", (-F.col("n")).alias("rare"), F.explode(F.concat(cuts, skips)).alias("p"))
    sharing = spread.groupBy("p.before", "p.after").agg(
        F.sort_array(F.collect_list(F.struct("rare", "at", "p.kind"))).alias("words")).where("size(words) > 1")
    sharing = sharing.select(
        F.filter("words", lambda w: w["kind"] == 0).alias("cut"), F.filter("words", lambda w: w["kind"] > 0).alias("skipped"),
        F.filter("words", lambda w: w["kind"] == 2).alias("shortened"), F.explode("words").alias("own"))
    replaced, cut = F.size("skipped") - 1, F.col("own.kind") == 0
    top = F.slice("skipped", 1, 2)
    others = F.when(cut, F.slice("shortened", 1, 1)).when(F.col("own.kind") == 2, F.concat(top, "cut")).otherwise(top)
    near = sharing.select(
        "own.at", F.when(cut, F.size("shortened")).when(F.col("own.kind") == 2, replaced + F.size("cut")).otherwise(replaced).alias("near"),
        F.array_min(F.filter(others, lambda w: w["at"] != F.col("own.at"))).alias("best"))
    near = near.where("near > 0").groupBy("at").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return forward.select("at", "word", "n").join(near, "at", "left").select(
        "at", "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("best").isNotNull(), F.struct(F.col("best.at").alias("at"), (-F.col("best.rare")).alias("n"))).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms(at, to)`` to the end of each chain; every pass doubles the steps taken."""
    while True:
        onward = forms.select(F.col("at").alias("to"), F.col("to").alias("next"))
        stepped = staged(forms.join(onward, "to", "left").select("at", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "spelling")
        forms = stepped.select("at", "to")
        if stepped.where("moved").isEmpty():
            return forms


def group_spellings(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                    factor: float = FACTOR) -> DataFrame:
    """Find the common form of each rare spelling in ``words(word)``, one row per occurrence.

    Words shorter than ``least_letters`` or rarer than ``least_count`` are left
    out, null ones too. Returns ``word``, ``form`` (the most frequent word one
    letter apart, if it occurs ``factor`` times as often, else null), ``root``
    (where following forms ends), ``n`` (occurrences), ``n_near`` (words one letter
    apart) and ``form_n``. Among equally frequent words the first in code-point
    order is the form. An empty table gives an empty result.
    """
    prepare(words.sparkSession)
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    near = staged(near_words(counted), "spelling")
    formed = near.where(F.col("best.n") >= factor * F.col("n")).select("at", F.col("best.at").alias("to"), F.col("best.n").alias("form_n"))
    roots = _roots(formed.select("at", "to")).withColumnRenamed("to", "last")
    names = near.select(F.col("at").alias("to"), F.col("word").alias("form"))
    variants = (
        formed.join(roots, "at").join(names, "to")
        .join(names.withColumnsRenamed({"to": "last", "form": "root"}), "last").select("at", "form", "root", "form_n"))
    return near.join(variants, "at", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The forms of all words of all documents."""
    return group_spellings(document_words(read(spark, root, "documents")))
