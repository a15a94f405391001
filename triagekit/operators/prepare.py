"""Ticket and log preparation: current versions, dedupe, placeholders, trust."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triagekit.functions.text import is_blank, null_placeholder

LABEL_COLUMNS = ("category_1", "category_2", "department", "old_category_2")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order`` (put the newest first).

    Planned as a row-number-one window, which Spark turns into a group limit
    applied on the map side before the shuffle as well as after it.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group in ``order``, numbered by ``_rn``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= most)


def current_tickets(tickets: DataFrame) -> DataFrame:
    """The latest export of each ticket (largest ``exported_at``)."""
    return latest_per_key(tickets, ["ticket_id"], [F.col("exported_at").desc()])


def known_labels(crosswalk: DataFrame) -> DataFrame:
    """The reporting labels the crosswalk can produce, as ``_label``."""
    return crosswalk.select(F.col("reporting_label").alias("_label")).distinct()


def filter_known_labels(tickets: DataFrame, crosswalk: DataFrame, label: str = "category_2") -> DataFrame:
    """Tickets whose class equals a crosswalk reporting label exactly."""
    return tickets.join(known_labels(crosswalk), F.col(label) == F.col("_label"), "left_semi")


def eligible_keys(tickets: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """``(ticket_id, exported_at, category_2)`` of tickets a balanced sample may
    draw: current version, no null in any column, class reportable through the
    crosswalk. The version shuffle moves only keys and a completeness flag,
    never the transcripts.
    """
    complete = F.lit(True)
    for c in tickets.columns:
        complete = complete & F.col(c).isNotNull()
    narrow = tickets.select("ticket_id", "exported_at", "category_2", complete.alias("_complete"))
    cur = current_tickets(narrow).where("_complete").drop("_complete")
    return filter_known_labels(cur, crosswalk)


def attach_tickets(tickets: DataFrame, keys: DataFrame) -> DataFrame:
    """Full ticket rows for the keys of a sample, whose size its target bounds:
    one broadcast join on ``(ticket_id, exported_at)``, copies dropped."""
    extra = [c for c in keys.columns if c not in ("ticket_id", "exported_at", "category_2")]
    picked = keys.select("ticket_id", "exported_at", *extra)
    rows = tickets.join(F.broadcast(picked), ["ticket_id", "exported_at"], "inner")
    return latest_per_key(rows, ["ticket_id"], [F.col("exported_at").desc()])


def transcribed_keys(tickets: DataFrame, empty: bool = False) -> DataFrame:
    """``(ticket_id, exported_at)`` of current tickets whose transcript is not
    null, nor empty unless ``empty`` ones count, found without moving any transcript."""
    has_text = F.col("text").isNotNull() if empty else F.coalesce(F.col("text") != "", F.lit(False))
    narrow = tickets.select("ticket_id", "exported_at", has_text.alias("_has_text"))
    return current_tickets(narrow).where("_has_text").drop("_has_text")


def attach_text(tickets: DataFrame, keys: DataFrame) -> DataFrame:
    """``keys`` with the transcript of each ``(ticket_id, exported_at)``, once per key."""
    texts = tickets.select("ticket_id", "exported_at", "text")
    return keys.join(texts, ["ticket_id", "exported_at"]).dropDuplicates(["ticket_id", "exported_at"])


def null_placeholders(tickets: DataFrame, columns: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Null label cells that hold a placeholder such as ``N/A`` or a blank."""
    return tickets.select(*[null_placeholder(c).alias(c) if c in columns else F.col(c) for c in tickets.columns])


def quarantine_reason(text: str = "text", label: str = "category_2") -> Column:
    """``no_text`` (checked first), ``no_label`` or null for a usable row."""
    return F.when(is_blank(text), "no_text").when(F.col(label).isNull(), "no_label")


def disputed_tickets(reviews: DataFrame) -> DataFrame:
    """Tickets with any review mark (a non-null ``wrong_gt``, even '0' or blank)."""
    return reviews.where(F.col("wrong_gt").isNotNull()).select("ticket_id").distinct()


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Each ticket's current mark: latest review; ties prefer a mark, then the
    larger mark, then the larger reviewer."""
    latest = latest_per_key(
        reviews, ["ticket_id"],
        [F.col("reviewed_at").desc(), F.col("wrong_gt").isNotNull().desc(),
         F.col("wrong_gt").desc_nulls_last(), F.col("reviewer").desc_nulls_last()],
    )
    return latest.withColumn("disputed", F.col("wrong_gt").isNotNull())


def latest_summaries(summaries: DataFrame, keys: Sequence[str] = ("ticket_id", "prompt_version")) -> DataFrame:
    """The newest non-null summary per key; ties by the larger summary text."""
    usable = summaries.where(F.col("summary").isNotNull())
    return latest_per_key(usable, list(keys), [F.col("written_at").desc(), F.col("summary").desc()])


def transcripts(conversations: DataFrame) -> DataFrame:
    """One ``role: text`` transcript per conversation, in turn order.

    System turns are dropped and the assistant is written ``agent``. A
    conversation's turns are bounded by its length, so they are gathered per
    conversation after a shuffle on ``conv_id``. Turns without a number go last.
    """
    kept = conversations.where(F.coalesce(F.col("role") != "system", F.lit(True)))
    role = F.when(F.col("role") == "assistant", F.lit("agent")).otherwise(F.col("role"))
    lines = kept.select("conv_id", "turn", F.concat(role, F.lit(": "), F.coalesce("text", F.lit(""))).alias("line"))
    grouped = lines.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn").isNull().alias("_late"), "turn", "line"))).alias("_lines"),
        F.count(F.lit(1)).alias("turns"),
    )
    return grouped.select(
        "conv_id", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("text"), "turns"
    )
