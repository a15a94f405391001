"""Severity of toxic language by ordinal regression on sparse text features.

Severity grades are ordered, so one weight per feature moves a text up or down
the whole scale, and only the thresholds between grades differ. The features
are words and the beginnings of words, which also catch inflected forms. Only
features that tell toxic from clean texts in the labelled sample beyond doubt
take part, so long clean texts do not collect points by chance.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.tables import prepare, read, staged
from triagekit.llm.wordcache import WordCache

# Labelled documents that the model is fitted on, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
# Most features, and how many standard errors apart their shares in toxic and clean texts must be.
MOST_FEATURES = 10_000
CLEAR = 5.0
STEMS = (4, 5)
# Grade 0 is clean; toxic texts are graded by how many telling features they hold.
TOXIC_GRADES = 3
REMEMBERED_CHARACTERS = 7_000_000


def word_features(word: str) -> list[int]:
    """Hashes of a lower-case word without outer punctuation and of its beginnings."""
    word = word.strip(string.punctuation)
    parts = {word + " ", *(word[:n] for n in STEMS if len(word) >= n)} if word else ()
    return [zlib.crc32(part.encode("utf-8", "surrogatepass")) for part in parts]


def text_features(text: str | None) -> set[int]:
    return {f for word in set((text or "").lower().split()) for f in word_features(word)}


@dataclass
class SeverityModel:
    """``weights`` by feature hash and the rising ``thresholds`` between neighbouring grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def at_least(self, scores: np.ndarray) -> np.ndarray:
        """Chance of each grade from 1 on, or a higher one, for the summed weights of texts."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit_severity(examples: list[list[int]], grades: np.ndarray, rounds: int = 400, ridge: float = 1e-3,
                 rate: float = 0.1) -> SeverityModel:
    """Fit a cumulative-link model by gradient steps on the examples' features and grades 0, 1, 2, ...

    The chance of a grade above ``k`` is the logistic of the summed weights
    minus threshold ``k``; thresholds are kept in order by fitting their gaps.
    """
    names, column = np.unique(np.array([f for e in examples for f in e], np.int64), return_inverse=True)
    row = np.repeat(np.arange(len(examples)), [len(e) for e in examples])
    top = int(grades.max(initial=0))
    if not top:
        return SeverityModel({}, np.array([50.0]))
    above = grades[:, None] > np.arange(top)
    share = np.clip(above.mean(axis=0), 1e-6, 1 - 1e-6)
    start = np.log(1 / share - 1)
    parameters = np.concatenate([np.zeros(len(names)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    each = np.arange(len(examples))
    for step in range(1, rounds + 1):
        weights, first, gaps = parameters[: len(names)], parameters[len(names)], np.exp(parameters[len(names) + 1 :])
        thresholds = first + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], len(examples))
        higher = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50)))  # chance of more than grade k
        edge = np.column_stack([np.ones(len(examples)), higher, np.zeros(len(examples))])
        slope = np.column_stack([np.zeros(len(examples)), higher * (1 - higher), np.zeros(len(examples))])
        chance = np.maximum(edge[each, grades] - edge[each, grades + 1], 1e-12)
        by_score = -(slope[each, grades] - slope[each, grades + 1]) / chance / len(examples)
        by_threshold = np.zeros((len(examples), top + 2))
        by_threshold[each, grades] += slope[each, grades] / chance
        by_threshold[each, grades + 1] -= slope[each, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(column, by_score[row], len(names)) + ridge * weights / max(1, len(names)), later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        parameters = parameters - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-10)
    thresholds = parameters[len(names)] + np.concatenate([[0], np.cumsum(np.exp(parameters[len(names) + 1 :]))])
    return SeverityModel(dict(zip(names.tolist(), parameters[: len(names)].tolist())), thresholds)


def severity_grades(telling: np.ndarray, toxic: np.ndarray, grades: int = TOXIC_GRADES) -> np.ndarray:
    """Grades for texts labelled only toxic or clean: 0 for clean, then by the number of ``telling`` features.

    Toxic texts are divided into ``grades`` parts of about equal size; texts with equal counts share a grade.
    """
    if not toxic.any():
        return np.zeros(len(toxic), np.int64)
    cuts = np.unique(np.quantile(telling[toxic], np.arange(1, grades) / grades))
    found = np.where(toxic, 1 + np.searchsorted(cuts, telling, side="left"), 0)
    return np.unique(found, return_inverse=True)[1] if (found == 0).any() else found


def telling_features(examples: DataFrame, telling: frozenset[int]) -> DataFrame:
    """``toxic`` and ``held``, those of its ``features`` that are ``telling``, of each example."""

    def run(batches):
        for batch in batches:
            held = [[f for f in features if f in telling] for features in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.list_(pa.int64()))], ["toxic", "held"])

    return examples.select("toxic", "features").mapInArrow(run, "toxic boolean, held array<long>")


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, most_features: int = MOST_FEATURES) -> SeverityModel:
    """Fit the model on up to ``sample_rows`` documents of ``labels(doc_id, toxic)``.

    Documents without a label or text do not take part. Of the features that tell
    toxic from clean texts, the ``most_features`` clearest get a weight.
    """
    prepare(docs.sparkSession)
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def extract(batches):
        for batch in batches:
            found = [sorted(text_features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["toxic", "features"])

    examples = staged(docs.select("doc_id", F.col("text").cast("string")).where("text IS NOT NULL").join(
        F.broadcast(chosen), "doc_id").select((F.col("toxic") > 0).alias("toxic"), "text").mapInArrow(
        extract, "toxic boolean, features array<long>"), "toxicity")
    totals = examples.agg(F.count("*").alias("n"), F.count_if("toxic").alias("toxic")).first()
    bad, good = totals.toxic, totals.n - totals.toxic
    if not bad or not good:
        return SeverityModel({}, np.array([50.0 if good or not bad else -50.0]))
    counts = examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    both = (F.col("bad") + F.col("good") + 1) / (totals.n + 2)
    apart = (F.col("bad") / bad - F.col("good") / good) / F.sqrt(both * (1 - both) * (1 / bad + 1 / good))
    clear = counts.where(F.abs(apart) > CLEAR).select("feature", apart.alias("apart")).orderBy(
        F.desc(F.abs("apart")), "feature").limit(most_features)
    signs = {r.feature: r.apart > 0 for r in clear.collect()}
    table = telling_features(examples, frozenset(signs)).collect()
    features = [r.held for r in table]
    telling = np.array([sum(signs[f] for f in e) for e in features])
    return fit_severity(features, severity_grades(telling, np.array([r.toxic for r in table])))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of each text of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``expected_severity`` (the mean grade), ``grade`` (the
    highest that the text reaches more likely than not) and ``toxic`` (grade 1
    or more). Null and empty texts are scored as texts without features.
    Repeated rows are scored alike.
    """
    prepare(docs.sparkSession)

    def run(batches):
        known = WordCache(REMEMBERED_CHARACTERS)
        weight = model.weights
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, scores = batch.slice(at, 1000), []
                for text in part.column(1).to_pylist():
                    held = set(map(known.__getitem__, set((text or "").lower().split())))
                    if known.missed:
                        fresh = {w: tuple(f for f in word_features(w) if f in weight) or () for w in known.missed}
                        known.missed = []
                        known.make_room(fresh)
                        known.update(fresh)
                        held.update(fresh.values())
                    held.discard(None)
                    scores.append(sum(weight[f] for f in {f for features in held for f in features}))
                chances = model.at_least(np.array(scores))
                grade = (chances > 0.5).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(chances.sum(axis=1)), pa.array(grade, pa.int32()), pa.array(grade > 0)],
                    ["doc_id", "expected_severity", "grade", "toxic"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, expected_severity double, grade int, toxic boolean")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of all documents, by a model fitted on the labelled ones.

    The labels only say toxic or clean. Grades above 0 follow from how many telling
    features a labelled text holds, so they order texts by how much toxic
    language and carry no human judgement of how severe it is.
    """
    docs = read(spark, root, "documents")
    return score_severity(docs, train(docs, read(spark, root, "labels")))
