"""Grouped aggregates: the three averages, counts, bags and vector sums.

All are built-in aggregate functions, so Spark plans them as a partial
aggregate before the shuffle and a final one after it; a hot key costs one
partial row per input partition, not one row per review.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_by(df: DataFrame, key: str, col: str, alias: str = "avg_stars") -> DataFrame:
    """Arithmetic mean of the non-null values per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(col).alias(alias))


def floor_mean(col: str) -> Column:
    """Whole-star mean: the sum of whole values over their count, cut to a whole number.

    Everything stays a double, so values of any size are accepted; from 2**53 on
    every double is whole already.
    """
    def whole(value: Column, cut) -> Column:
        return F.when(F.abs(value) < 2.0 ** 53, cut(value).cast("double")).otherwise(value)

    mean = F.sum(whole(F.col(col), F.floor)) / F.count(col)
    return F.when(F.count(col) > 0, whole(mean, lambda m: m.cast("long")))


def floor_mean_by(df: DataFrame, key: str, col: str, alias: str = "avg_stars") -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(floor_mean(col).alias(alias))


def count_by(df: DataFrame, key: str, col: str, alias: str = "n_reviews") -> DataFrame:
    """Non-null values of ``col`` per non-null key (may be 0)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(col).alias(alias))


def bag(cols: Sequence[str]) -> Column:
    """Aggregate: the bag of rows as an array of structs sorted ascending by
    their fields in order (nulls first); duplicates kept."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols])))


def group_rows(df: DataFrame, key: str, cols: Sequence[str], alias: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(bag(cols).alias(alias))


def vector_mean(col: str, width: int) -> list[Column]:
    """Element-wise mean of a fixed-width array column, as ``width`` aggregates."""
    return [F.avg(F.col(col)[i]) for i in range(width)]


def vector_sum(col: str, width: int, weight: Column | None = None) -> list[Column]:
    """Element-wise (optionally weighted) sum of a fixed-width array column."""
    w = weight if weight is not None else F.lit(1.0)
    return [F.sum(w * F.col(col)[i]) for i in range(width)]


def gram(col: str, width: int) -> list[Column]:
    """Upper triangle of sum(y * y^T) for a fixed-width array column, row-major."""
    return [F.sum(F.col(col)[i] * F.col(col)[j]) for i in range(width) for j in range(i, width)]
