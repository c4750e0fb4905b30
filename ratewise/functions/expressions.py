"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by field trimming: every code point from U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), with or without an exponent. NaN, Infinity, commas and words fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c) -> Column:
    """Trim leading and trailing U+0000-U+0020 (Spark's ``trim`` keeps tabs)."""
    return F.btrim(col_of(c), F.lit(CONTROL_AND_SPACE))


def empty_to_null(c) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def strip_trailing_separators(c, sep: str) -> Column:
    """Drop trailing separators: a character-set trim for a one-character
    separator, a regular expression otherwise."""
    if len(sep) == 1:
        return F.rtrim(col_of(c), F.lit(sep))
    return F.regexp_replace(col_of(c), f"(?:{re.escape(sep)})+$", "")


def split_fields(c, sep: str) -> Column:
    """Split on the literal separator ``sep``, dropping trailing empty fields.

    Text that is empty after dropping trailing separators has no fields.
    """
    stripped = strip_trailing_separators(c, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1))


def field_count(c, sep: str) -> Column:
    return F.size(split_fields(c, sep))


def is_blank(c) -> Column:
    """White-space-only (or empty) line."""
    return trim_control(c) == ""


def finite_decimal(c) -> Column:
    """Parse text as a finite double, or null when it is not a decimal number.

    The pattern admits no NaN or Infinity spelling; a number beyond the largest
    double is read as infinite and so isn't accepted. Length doesn't matter.
    """
    c = col_of(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def whole_match(c, regex: str) -> Column:
    """True when the whole value matches ``regex`` (case-sensitive).

    ``rlike`` searches, so the pattern is anchored with ``\\A`` and ``\\z``
    (``$`` would also match before a final line break); null never matches.
    """
    return F.coalesce(col_of(c).rlike(f"\\A(?:{regex})\\z"), F.lit(False))


def not_whole_match(c, regex: str) -> Column:
    """Negation of :func:`whole_match` where a null value qualifies for neither."""
    c = col_of(c)
    return c.isNotNull() & ~c.rlike(f"\\A(?:{regex})\\z")


def double_text(c) -> Column:
    """Shortest decimal text that reads back as the same double.

    Spark's double-to-string cast already produces the shortest round-trip
    form; whole numbers keep a ``.0`` suffix (``4.0``).
    """
    return col_of(c).cast("string")


def dot(a, b) -> Column:
    """Dot product of two equally long numeric arrays."""
    return F.aggregate(F.zip_with(col_of(a), col_of(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)
