"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before wrote. All but the last return the columns
of the documents they were given. Empty tables pass through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagekit.llm.mixing import mix_sources
from triagekit.llm.packing import pack_documents
from triagekit.llm.quality_model import judge_quality
from triagekit.llm.repeated_text import remove_repeats
from triagekit.llm.simhash import near_duplicate_groups
from triagekit.llm.tables import read, staged


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, beside its id and a hash of its text, so that no column of its own can clash."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")
    return docs.select("doc_id", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_hash"), row)


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a language model of the documents labelled good finds unlikely; rows without an id stay.

    Rows that share an id are judged one by one.
    """
    rejected = judge_quality(docs, read(spark, root, "labels")).where("NOT accepted").select("doc_id", "text_hash")
    return _whole(docs).join(rejected, ["doc_id", "text_hash"], "left_anti").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row repeats.

    Rows without an id, and rows that share one, stay once for each text.
    """
    copies = near_duplicate_groups(docs, shingle_words=3, max_bits=2).where("doc_id <> component_id").select("doc_id", "text_hash")
    kept = _whole(docs).join(copies, ["doc_id", "text_hash"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take passages that occur more than once out of the texts; null texts become empty."""
    kept = remove_repeats(docs, with_rows=True)
    length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("kept_text"), "n_chars": length}
    return kept.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Bring sources to their target weights: documents beyond a budget go, those that it needs again repeat."""
    mixed = mix_sources(docs, with_rows=True).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each but the last is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
