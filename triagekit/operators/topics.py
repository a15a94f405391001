"""Topics of texts: clusters of similar word use, the same in every run.

Texts are vectors over a vocabulary, with rarer words weighing more. Clusters
begin from a bounded sample; then every text joins its nearest centre and the
centres move, a few times over all texts. Weights are whole numbers, so sums do
not depend on the order of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.backends.stage import ship_package
from triagekit.operators.text_features import words
from triagekit.session import new_run_dir
from triagekit.sources.sinks import materialize

VOCABULARY = 4000
# Words in more than the one share of the texts tell no topics apart; those in less than the other are names and slips.
MOST_TEXTS = 0.3
LEAST_TEXTS = 0.005
# Texts that the first centres are found among.
SAMPLE_ROWS = 2000
ROUNDS = 5
_UNIT = 1000  # length of a text's vector


def vocabulary(texts: DataFrame, size: int = VOCABULARY, least: float = LEAST_TEXTS, most: float = MOST_TEXTS) -> DataFrame:
    """The ``size`` most widespread words of ``texts(text)`` that a share from ``least``
    to ``most`` of them, and at least two, contain: ``word``, ``place`` and ``weight``."""
    total = texts.count()
    counted = texts.select(F.explode(F.array_distinct(words("text"))).alias("word")).groupBy("word").count()
    kept = counted.where((F.col("count") > 1) & F.col("count").between(least * total, most * total)).orderBy(F.desc("count"), "word").limit(size)
    rows = [(r.word, place, float(np.log(total / r["count"]))) for place, r in enumerate(kept.collect())]
    return texts.sparkSession.createDataFrame(rows, "word STRING, place INT, weight DOUBLE")


def text_vectors(texts: DataFrame, key: str, vocab: DataFrame) -> DataFrame:
    """``key`` and the places and weights of each text's known words; texts without any are left out."""
    spread = texts.select(key, F.explode(F.array_distinct(words("text"))).alias("word"))
    known = spread.join(F.broadcast(vocab), "word").groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("place", "weight"))).alias("known"))
    length = F.sqrt(F.aggregate("known", F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"]))
    return known.withColumn("length", length).select(
        key, F.col("known.place").alias("places"),
        F.transform("known", lambda w: F.round(w["weight"] * _UNIT / F.col("length")).cast("long")).alias("weights"))


def _dense(places: pa.Array, weights: pa.Array, size: int) -> np.ndarray:
    rows = np.zeros((len(places), size), np.int64)
    at = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    rows[at, places.flatten().to_numpy()] = weights.flatten().to_numpy()
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows.astype(float) ** 2).sum(axis=1, keepdims=True)), 1e-12)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    closeness = np.round(_unit(rows) @ centres.T, 9)  # equal texts and ties fall alike on every machine
    return closeness.argmax(axis=1), closeness.max(axis=1)


def first_centres(rows: np.ndarray, topics: int, rounds: int = 20) -> np.ndarray:
    """Centres among the given texts, each begun from the text that is like most others which the earlier ones are unlike."""
    alike = np.round(_unit(rows) @ _unit(rows).T, 9)
    chosen, covered = [], np.zeros(len(rows))
    while len(chosen) < min(topics, len(rows)):
        chosen.append(int(np.round(np.maximum(alike - covered, 0).sum(axis=1), 6).argmax()))
        covered = np.maximum(covered, alike[chosen[-1]])
    centres = _unit(rows[chosen])
    for _ in range(rounds):
        index, _ = _nearest(rows, centres)
        centres = _unit(np.stack([rows[index == t].sum(axis=0) if (index == t).any() else centres[t] for t in range(len(centres))]))
    return centres


def find_topics(texts: DataFrame, key: str, topics: int, terms: int = 10, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Group ``texts(<key>, text)`` into at most ``topics`` topics.

    Returns ``topic`` and ``terms`` (the words that set it apart most) for each
    topic, and ``key``, ``topic`` and ``closeness`` (cosine to the topic's
    centre) for each text that shares a word with another one.
    """
    spark = texts.sparkSession
    ship_package(spark)
    vocab = vocabulary(texts)
    names = [r.word for r in vocab.orderBy("place").collect()]
    size = len(names)
    vectors = materialize(text_vectors(texts, key, vocab), f"{new_run_dir(spark, 'topics')}/vectors")
    sample = vectors.orderBy(F.xxhash64(key), key).limit(SAMPLE_ROWS).select("places", "weights").toArrow().combine_chunks()
    key_type = vectors.schema[key].dataType.simpleString()
    if not sample.num_rows:
        return (spark.createDataFrame([], "topic INT, terms ARRAY<STRING>"),
                spark.createDataFrame([], f"{key} {key_type}, topic INT, closeness DOUBLE"))
    places, weights = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in sample.columns)
    centres = first_centres(_dense(places, weights, size), topics)
    sums = None
    for _ in range(rounds):

        def add_up(batches, centres=centres):
            total = np.zeros(centres.shape, np.int64)
            for batch in batches:
                rows = _dense(batch.column(0), batch.column(1), size)
                np.add.at(total, _nearest(rows, centres)[0], rows)
            topic, place = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"topic": topic, "place": place, "total": total[topic, place]})

        added = vectors.select("places", "weights").mapInArrow(add_up, "topic long, place long, total long")
        sums = np.zeros(centres.shape, np.int64)
        for row in added.groupBy("topic", "place").agg(F.sum("total").alias("total")).collect():  # no more than the centres hold
            sums[row.topic, row.place] = row.total
        centres = np.where(sums.any(axis=1, keepdims=True), _unit(sums), centres)

    def assign(batches):
        for batch in batches:
            index, closeness = _nearest(_dense(batch.column(1), batch.column(2), size), centres)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(index.astype(np.int32)), pa.array(closeness)],
                                             [key, "topic", "closeness"])

    apart = np.round(centres - _unit(sums.sum(axis=0, keepdims=True)), 9)
    best = np.argsort(-apart, axis=1, kind="stable")[:, :terms]
    named = spark.createDataFrame([(t, [names[p] for p in row if apart[t, p] > 0]) for t, row in enumerate(best)],
                                  "topic INT, terms ARRAY<STRING>")
    return named, vectors.select(key, "places", "weights").mapInArrow(assign, f"{key} {key_type}, topic int, closeness double")
