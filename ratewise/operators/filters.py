"""Row filters and projections used by the jobs.

All are column predicates, so Catalyst pushes them to the Parquet scan where
the format allows (null checks, equality) and evaluates the rest in the
first code-generated stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.expressions import is_blank, not_whole_match, trim_control, whole_match


def project(df: DataFrame, fields: Sequence[tuple[str, str, str | None]], trim: bool = False) -> DataFrame:
    """Pick, rename and cast columns: ``fields`` holds (source, name, type);
    a failed cast gives null instead of an error."""
    cols = []
    for source, name, dtype in fields:
        c = trim_control(source) if trim else F.col(source)
        cols.append((c.try_cast(dtype) if dtype else c).alias(name))
    return df.select(*cols)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` literally (case-sensitive);
    duplicates kept, nulls dropped."""
    return df.where(F.col(col).contains(F.lit(text)))


def filter_matches(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose whole ``col`` value matches ``regex``."""
    return df.where(whole_match(col, regex))


def filter_not_matches(df: DataFrame, col: str, regex: str) -> DataFrame:
    """Rows whose ``col`` does not match ``regex`` as a whole; a null passes
    neither this nor :func:`filter_matches`."""
    return df.where(not_whole_match(col, regex))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows of one key value."""
    return df.where(F.col(col) == F.lit(value))


def drop_empty(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null, empty or white space only."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~is_blank(c)
    return df.where(cond)
