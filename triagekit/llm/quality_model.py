"""Text quality by how well a language model of trusted text predicts a document.

The model is an interpolated Kneser-Ney model with three discounts per order,
over sequences of four UTF-16 characters, so it needs no tokenizer and works
for every script. Its tables stay distributed: documents travel in blocks, each
block asks for the sequences it holds once, and joins with the count tables
answer. A document is rejected when its perplexity is above what nearly all
trusted documents of its language stay below.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, read, staged

ORDER = 4
# Share of a language's trusted documents that lies below its threshold, and the room above it.
QUANTILE = 0.99
ROOM = 1.25
# One in so many trusted documents sets the thresholds and is not learned from.
HELD_OUT = 5
# A text's cost is averaged with so many characters of typical cost, as short texts tell little.
TYPICAL_CHARACTERS = 50
# Text that travels as one block; a single longer text is a block's largest part.
BLOCK_BYTES = 16 << 20
# Sequences that a task collects before it passes on their counts.
HELD_SEQUENCES = 4_000_000


def sequences(text: str | None) -> np.ndarray:
    """One key for each character and the end of a text: the character and the three before it, 16 bits each."""
    units = np.frombuffer((text or "").encode("utf-16-le", "surrogatepass"), "<u2").astype(np.uint64)
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), units, np.array([3], np.uint64)])
    n = len(units) + 1
    return reduce(lambda key, i: key << np.uint64(16) | padded[i : i + n], range(1, ORDER), padded[:n]).view(np.int64)


def _counted(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(np.r_[first, len(values)])


def count_sequences(texts: DataFrame) -> DataFrame:
    """How often each sequence occurs in ``texts(text)``: ``gram`` and ``n``, summed in the tasks first."""

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(sequences(text))
                size += len(held[-1])
                if size > HELD_SEQUENCES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in _counted(held)], ["gram", "n"])
                    held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in _counted(held)], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _tail(gram: str | Column, characters: int) -> Column:
    return F.col(gram).bitwiseAND(F.lit((1 << 16 * characters) - 1)) if characters < 4 else F.col(gram)


def _history(gram: str | Column) -> Column:
    return F.shiftrightunsigned(gram, 16)


def smoothed_orders(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """For each order from 1 to 4, ``(gram, direct)`` and ``(history, rest)``.

    ``direct`` is the discounted share of a sequence among those with its
    history, and ``rest`` what the discounts leave to the next lower order. The
    highest order counts occurrences, lower ones how many different characters
    come before a sequence. Once, twice and more often seen sequences have
    discounts of their own, estimated from how many of each there are.
    """
    orders = []
    for order in range(ORDER, 0, -1):
        of = counts.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))).first()
        share = of.n1 / (of.n1 + 2 * of.n2) if of.n1 and of.n2 else 0.5
        more = [getattr(of, f"n{k + 1}") / max(1, getattr(of, f"n{k}")) for k in (1, 2, 3)]
        cut = [min(max(k - (k + 1) * share * more[k - 1], 0.1 * k), 0.9 * k) for k in (1, 2, 3)]
        discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        histories = counts.groupBy(_history("gram").alias("history")).agg(
            F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("rest"))
        direct = counts.withColumn("history", _history("gram")).join(histories, "history").select(
            "gram", ((F.col("n") - discount) / F.col("total")).alias("direct"))
        orders.insert(0, (direct, histories.select("history", "rest")))
        counts = counts.groupBy(_tail("gram", order - 1).alias("gram")).agg(F.count("*").alias("n")) if order > 1 else counts
    return orders


def sequence_costs(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``cost``, the negative log probability of a sequence's last character, to ``asked(gram)``.

    Unseen sequences fall back to shorter ones, and unseen characters to an even
    chance among all seen ones and one more.
    """
    orders = smoothed_orders(counts)
    characters = orders[0][0].count()
    found, chance = asked, F.lit(1 / (characters + 1))
    for order, (direct, histories) in enumerate(orders, 1):
        a, b = f"direct{order}", f"rest{order}"
        found = found.withColumn("key", _tail("gram", order)).withColumn("past", _history("key"))
        found = found.join(direct.select(F.col("gram").alias("key"), F.col("direct").alias(a)), "key", "left")
        found = found.join(histories.select(F.col("history").alias("past"), F.col("rest").alias(b)), "past", "left")
        chance = F.coalesce(F.col(a), F.lit(0.0)) + F.coalesce(F.col(b), F.lit(1.0)) * chance
    return found.select("gram", (-F.log(chance)).alias("cost"))


def perplexities(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Perplexity of each text of ``docs(doc_id, lang, text)`` under the model of ``counts``.

    Blocks of documents are shuffled once; each sends its distinct sequences to
    the count tables and gets their costs back.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks))
    placed = docs.select(block.alias("block"), "doc_id", "lang", "text", F.xxhash64("text").alias("text_hash")).repartition(blocks, "block")

    def ask(batches):
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, text in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                held.setdefault(number, []).append(_counted([sequences(text)])[0])
                if len(held[number]) > 1000:
                    held[number] = [_counted(held[number])[0]]
        for number, keys in held.items():
            grams = _counted(keys)[0]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), number)), pa.array(grams)], ["block", "gram"])

    def answer(texts: pa.Table, costs: pa.Table) -> pa.Table:
        grams, cost = costs["gram"].to_numpy(), costs["cost"].to_numpy()
        order = np.argsort(grams)
        grams, cost, found = grams[order], cost[order], []
        for batch in texts.select(["text"]).to_batches(max_chunksize=1000):
            for text in batch.column(0).to_pylist():
                keys, n = _counted([sequences(text)])
                found.append((int(n.sum()), float(np.exp(cost[np.searchsorted(grams, keys)] @ n / n.sum()))))
        lengths, values = zip(*found)
        return pa.table({"doc_id": texts["doc_id"], "lang": texts["lang"], "text_hash": texts["text_hash"], "length": pa.array(lengths, pa.int64()),
                         "perplexity": pa.array(values, pa.float64())})

    asked = placed.mapInArrow(ask, "block long, gram long")
    costs = sequence_costs(asked.select("gram").distinct(), counts)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.groupBy("block").cogroup(asked.join(costs, "gram").groupBy("block")).applyInArrow(
        answer, f"doc_id {kind}, lang string, text_hash long, length long, perplexity double")


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, room: float = ROOM) -> DataFrame:
    """Judge the texts of ``docs(doc_id, lang, text)`` by a model of those that ``labels(doc_id, quality)`` trusts.

    Returns ``doc_id``, ``lang``, ``text_hash`` (XXH64 of the text, which tells rows
    with one id apart), ``perplexity``, ``threshold`` and ``accepted``.
    The threshold of a language is the ``quantile`` of its trusted documents'
    perplexities times ``room``, taken from trusted documents that the model has
    not seen. Short texts are judged as if typical text followed. Languages in
    which no trusted document was held out have no threshold, and their documents
    are accepted, as are all without any trusted text. A
    null language is one of its own. Null and empty texts predict only their
    end and are judged alike; repeated rows are each judged.
    """
    prepare(docs.sparkSession)
    texts = docs.select("doc_id", F.col("lang").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    trusted = staged(labels.where("quality > 0").select("doc_id").distinct(), "trusted")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(HELD_OUT)) == 0
    # Hashing the ids spares the texts a sort.
    learned = texts.join(trusted.where(~held_out).hint("shuffle_hash"), "doc_id", "left_semi")
    counts = staged(count_sequences(learned), "sequences")
    scored = staged(perplexities(texts, counts), "perplexity")
    calibration = scored.join(trusted.where(held_out), "doc_id", "left_semi")
    typical = calibration.groupBy(F.col("lang").alias("name")).agg(F.percentile_approx("perplexity", 0.5, 10_000).alias("typical"))
    weight = F.col("length") / (F.col("length") + TYPICAL_CHARACTERS)
    judged = F.exp(weight * F.log("perplexity") + (1 - weight) * F.log("typical"))
    same_language = F.col("lang").eqNullSafe(F.col("name"))
    limits = calibration.join(typical, same_language).groupBy("name", "typical").agg(
        (room * F.percentile_approx(judged, quantile, 10_000)).alias("threshold"))
    return scored.join(limits, same_language, "left").select(
        "doc_id", "lang", "text_hash", "perplexity", "threshold", F.coalesce(judged <= F.col("threshold"), F.lit(True)).alias("accepted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, by a model of the ones labelled good."""
    return judge_quality(read(spark, root, "documents"), read(spark, root, "labels"))
