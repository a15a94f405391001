"""Models learned from the transcripts themselves, without a paid service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.operators import prepare as pp
from triagekit.operators.text_classifier import apply_classifier, train_classifier
from triagekit.operators.text_features import labelled_keys
from triagekit.operators.topics import find_topics
from triagekit.plans.common import Tables
from triagekit.session import new_run_dir
from triagekit.sources.sinks import materialize

TEST_FROM = "2026-06-01 00:00:00"
TOPICS = 12
EXAMPLES = 3


def local_classifier(spark: SparkSession, root: str, cut: str = TEST_FROM, model_path: str | None = None) -> DataFrame:
    """Train a text classifier on the tickets opened before ``cut`` and classify the later ones.

    Only tickets with a class that the crosswalk can report take part. The
    classifier is stored in ``model_path`` (default: a new folder);
    ``apply_classifier`` uses it on other transcripts. Without earlier tickets
    there is nothing to predict, and no rows are returned.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "local_classifier")
    model_path = model_path or f"{out}/model"
    keys = pp.filter_known_labels(labelled_keys(t.tickets, "opened_at"), t.crosswalk)
    texts = materialize(pp.attach_text(t.tickets, keys).withColumn("_earlier", F.col("opened_at") < F.lit(cut).cast("timestamp_ntz")),
                        f"{out}/texts")
    earlier, later = texts.where("_earlier"), texts.where("NOT _earlier").select("ticket_id", "category_2", "text")
    if earlier.isEmpty():
        return spark.createDataFrame([], "ticket_id BIGINT, category_2 STRING, predicted STRING, score DOUBLE, match BOOLEAN")
    train_classifier(earlier, "category_2", model_path)
    return apply_classifier(later, model_path).select(
        "ticket_id", "category_2", "predicted", "score", (F.col("predicted") == F.col("category_2")).alias("match"))


def discover_topics(spark: SparkSession, root: str, topics: int = TOPICS) -> DataFrame:
    """Group the tickets whose label the crosswalk cannot report into topics, to find classes that the taxonomy lacks.

    Returns one row per topic, the largest first: ``topic``, ``tickets``,
    ``terms`` (the words that set it apart), ``labels`` (the human labels of its
    tickets with their numbers, most frequent first) and ``examples`` (the
    tickets nearest to its centre). The topic of every ticket is published beside
    it. Tickets without a label take no part.
    """
    t = Tables(spark, root)
    out = new_run_dir(spark, "discover_topics")
    labelled = labelled_keys(t.tickets).where("category_2 IS NOT NULL")
    unknown = labelled.join(pp.known_labels(t.crosswalk), F.col("category_2") == F.col("_label"), "left_anti")
    texts = materialize(pp.attach_text(t.tickets, unknown).select("ticket_id", "category_2", "text"), f"{out}/texts")
    named, grouped = find_topics(texts.select("ticket_id", "text"), "ticket_id", topics)
    assigned = materialize(grouped.join(texts.select("ticket_id", "category_2"), "ticket_id"), f"{out}/ticket_topics")
    labels = assigned.groupBy("topic", "category_2").count().groupBy("topic").agg(
        F.sum("count").alias("tickets"),
        F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("n"), "category_2"))).alias("_labels"))
    nearest = pp.rank_within(assigned, ["topic"], [F.col("closeness").desc(), F.col("ticket_id")], EXAMPLES)
    examples = nearest.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("_rn", "ticket_id"))).alias("_near"))
    return named.join(labels, "topic").join(examples, "topic").select(
        "topic", "tickets", "terms",
        F.transform("_labels", lambda x: F.struct(x["category_2"].alias("label"), (-x["n"]).alias("tickets"))).alias("labels"),
        F.col("_near.ticket_id").alias("examples")).orderBy(F.desc("tickets"), "topic")
