"""Label and text expressions used before comparing, grouping or exporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by clean_label: Unicode letters, digits, underscore and white space.
_NOT_LABEL_CHAR = r"[^\p{L}\p{N}_\s\p{Z}\x{0B}\x{85}]"
# Leading or trailing white space, Unicode-aware (Spark's trim only removes spaces).
_EDGE_SPACE = r"^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$"
# Any character that is not white space.
_NON_SPACE = r"[^\s\p{Z}\x{0B}\x{85}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_key(c: Column | str) -> Column:
    """Upper-case key used to look up routing parents."""
    return F.upper(_col(c))


def lower_key(c: Column | str) -> Column:
    """Lower-case key used to look up leaves of the business tree."""
    return F.lower(_col(c))


def normalize_label(c: Column | str) -> Column:
    """Canonical level-2 label: each underscore becomes a space, then upper case.

    Nothing is trimmed, so a trailing space survives and stays visible to
    taxonomy validation.
    """
    return F.upper(F.translate(_col(c), "_", " "))


def clean_label(c: Column | str) -> Column:
    """Lower-case and delete every character that is not a letter, digit,
    underscore or white space. Runs of spaces are kept; null stays null."""
    return F.regexp_replace(F.lower(_col(c)), _NOT_LABEL_CHAR, "")


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def has_edge_space(c: Column | str) -> Column:
    return _col(c).rlike(_EDGE_SPACE)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or holds no non-white-space character."""
    c = _col(c)
    return c.isNull() | ~c.rlike(_NON_SPACE)


def null_placeholder(c: Column | str, tokens=("", "n/a", "na", "null", "none")) -> Column:
    """Null a cell that, trimmed, is empty or a null token in any case."""
    c = _col(c)
    return F.when(F.lower(trim_space(c)).isin(*tokens), F.lit(None)).otherwise(c)


def pair_key(truth: Column | str, prediction: Column | str) -> Column:
    """``truth ; prediction``; null when either side is null (unlike concat_ws)."""
    return F.concat(_col(truth), F.lit(" ; "), _col(prediction))


def sanitize_text(c: Column | str) -> Column:
    """CRLF becomes LF, then a lone CR becomes the two characters backslash, r."""
    return F.replace(F.replace(_col(c), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\\r"))


def normalize_whitespace(c: Column | str) -> Column:
    """Unify line ends, collapse runs of line feeds and trim every line."""
    unified = F.regexp_replace(F.replace(_col(c), F.lit("\r\n"), F.lit("\n")), "\r", "\n")
    collapsed = F.regexp_replace(unified, "\n+", "\n")
    lines = F.split(collapsed, "\n", -1)
    return F.array_join(F.transform(lines, trim_space), "\n")


def double_quotes(c: Column | str) -> Column:
    """Double every double-quote character."""
    return F.replace(_col(c), F.lit('"'), F.lit('""'))


def percent_text(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` rounded half-up to two decimals, as text such as ``3.12%``.

    Computed in exact integer arithmetic so that the text never depends on
    binary floating-point rounding; null when the denominator is 0.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    hundredths = F.floor((n * 20000 + d) / (d * 2)).cast("long")
    text = F.concat(
        (hundredths / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(d > 0, text)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * n / d`` as a double; null when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * _col(numerator), _col(denominator))
