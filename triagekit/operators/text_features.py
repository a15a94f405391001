"""Words of texts as features for models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagekit.functions.text import is_blank
from triagekit.operators import prepare as pp

LEAST_LETTERS = 3


def words(text: str) -> Column:
    """The words of a text in lower case, short ones left out."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}]+"), lambda w: F.length(w) >= LEAST_LETTERS)


def labelled_keys(tickets: DataFrame, *columns: str) -> DataFrame:
    """``ticket_id``, ``exported_at``, the class and other ``columns`` of current tickets
    whose transcript is not blank, found without moving any transcript."""
    narrow = tickets.select("ticket_id", "exported_at", "category_2", *columns, (~is_blank("text")).alias("_has_text"))
    return pp.current_tickets(narrow).where("_has_text").drop("_has_text")
