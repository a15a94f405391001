"""Expressions over model output: scored JSON replies, bands, summary sections,
and the request text a classification call sends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagekit.functions.text import trim_space

# An enclosing Markdown code fence with an optional language word.
_FENCE = r"(?s)^```[A-Za-z0-9_+-]*[ \t]*\r?\n?(.*?)\s*```$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_fence(c: Column | str) -> Column:
    """Trim white space and remove one enclosing code fence."""
    trimmed = F.trim(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(trimmed.rlike(_FENCE), F.regexp_extract(trimmed, _FENCE, 1)).otherwise(trimmed)


def parse_scored_reply(c: Column | str) -> Column:
    """Struct ``(category, confidence, valid)`` of a JSON reply.

    The reply is valid when, after removing a fence, it is one JSON object and nothing else.
    ``confidence`` accepts numbers and numeric strings and is null outside
    1..100. An invalid reply yields nulls and ``valid = false``.
    """
    body = strip_fence(c)
    # Inside an array, the strict parser also rejects whatever follows the object.
    alone = F.concat(F.lit("["), body, F.lit("]"))
    valid = (F.json_object_keys(body).isNotNull() & F.try_parse_json(alone).isNotNull()
             & F.coalesce(F.json_array_length(alone) == 1, F.lit(False)))
    stated = F.get_json_object(body, "$.confidence")
    raw_conf = F.when(stated.rlike(_NUMBER), stated.try_cast("double"))
    conf = F.when((raw_conf >= 1) & (raw_conf <= 100), raw_conf)
    return F.when(
        _col(c).isNotNull(),
        F.struct(
            F.when(valid, F.get_json_object(body, "$.category")).alias("category"),
            F.when(valid, conf).alias("confidence"),
            valid.alias("valid"),
        ),
    )


def confidence_of(c: Column | str) -> Column:
    """Confidence of a scored reply, or null."""
    return parse_scored_reply(c).getField("confidence")


def confidence_band(c: Column | str) -> Column:
    """Five bands of twenty: 1-20 very low, then low, moderate, high, very high.

    Upper bounds are inclusive, so 20 is very low and 20.5 is low.
    """
    x = _col(c)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(x <= 20, "very low")
        .when(x <= 40, "low")
        .when(x <= 60, "moderate")
        .when(x <= 80, "high")
        .otherwise("very high")
    )


# Summary section headings: (column, preferred heading, alternative heading).
SUMMARY_SECTIONS = (
    ("sentiment", "customer sentiment", "sentiment"),
    ("cause", "cause of issue", "problem"),
    ("issue", "primary issue", "concern"),
    ("overall", "overall summary", "resolution"),
)
_ALL_HEADINGS = "customer sentiment|sentiment|cause of issue|problem|primary issue|concern|overall summary|resolution"


def _section(summary: Column, heading: str, exclude_prefix: str | None) -> Column:
    guard = rf"(?<!{exclude_prefix} )" if exclude_prefix else ""
    pattern = (
        rf"(?is)(?:^|(?<=\s)){guard}{heading}:(.*?)"
        rf"(?=(?:(?<=\s)(?:{_ALL_HEADINGS}):)|$)"
    )
    value = F.regexp_extract(summary, pattern, 1)
    cleaned = F.regexp_replace(F.regexp_replace(value, r"^\s+|\s+$", ""), r"\.$", "")
    return F.when(summary.rlike(pattern), cleaned)


def summary_section(c: Column | str, name: str) -> Column:
    """The text of one labelled section of a summary, or null when absent."""
    summary = _col(c)
    for col_name, preferred, alternative in SUMMARY_SECTIONS:
        if col_name == name:
            alt_guard = "customer" if alternative == "sentiment" else None
            return F.coalesce(
                _section(summary, preferred, None), _section(summary, alternative, alt_guard)
            )
    raise KeyError(name)


_SPACE = r"[\s\p{Z}\x{0B}\x{85}]"
_LINE_END = r"[\n\r\x{0B}\x{0C}\x{85}\x{2028}\x{2029}]"


def _heading(name: str, start: str) -> str:
    """A heading and its colon after ``start``; what precedes it is looked at only where its letters are found."""
    return rf"\Q{name}\E(?<={start}\Q{name}\E):"


def _raw_section(summary: Column, heading: str, headings: Sequence[str]) -> Column:
    begin = rf"(?isu){_heading(heading, f'(?:^|{_SPACE})')}"
    following = "|".join(_heading(h, _SPACE) for h in headings)
    rest = F.regexp_extract(summary, rf"{begin}(.*)", 1)
    return F.when(summary.rlike(begin), F.regexp_replace(rest, rf"(?isu)(?:{following}).*", ""))


def section_text(c: Column | str, heading: str, headings: Sequence[str]) -> Column:
    """The text under ``heading`` up to the next of ``headings``, trimmed; null when absent.

    A heading counts in any case, at the start of the summary or after white
    space, when a colon follows. The first of repeated headings counts.
    """
    return trim_space(_raw_section(_col(c), heading, headings))


def section_items(c: Column | str, heading: str, headings: Sequence[str]) -> Column:
    """The items under ``heading``, each begun by a hyphen that starts a line or stands
    between white space; null when the heading is absent. Text before the first
    item and empty items are left out."""
    hyphen = rf"(?<={_LINE_END})-|(?<={_SPACE})-(?={_SPACE})"
    parts = F.split(_raw_section(_col(c), heading, headings), hyphen)
    return F.filter(F.transform(parts, trim_space), lambda item, i: (i > 0) & (item != ""))


def render_system_prompt(template: str, menu: Column | str) -> Column:
    """Place a menu into a template at its ``{context}`` placeholder.

    Other braces in the template are literal text.
    """
    return F.replace(F.lit(template), F.lit("{context}"), _col(menu))
