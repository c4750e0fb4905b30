"""Joins and cogroups.

Every join here is a single-key equi-join. Which physical strategy runs is
left to Catalyst and adaptive execution (which measures the real sizes at
run time and splits skewed partitions), except where a side has a bound
that is known up front: a top-k result, or a side whose row count has been
checked against a limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.operators.aggregates import bag
from ratewise.operators.keyed import latest_per_key
from ratewise.session import materialize

# Largest side, in rows, that broadcast_join ships to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Plain inner join; duplicate keys multiply."""
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep every left row; unmatched ones get nulls."""
    return left.join(right, on, "left")


def semi_join(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (never multiplies)."""
    return df.join(keys, on, "left_semi")


def join_one_per_key(left: DataFrame, right: DataFrame, on: str,
                     prefer: Sequence[str]) -> DataFrame:
    """Join after reducing ``right`` to one row per key: the row with the
    greatest ``prefer`` columns. One output row per left row and key."""
    return left.join(latest_per_key(right, [on], list(prefer)), on, "inner")


def lookup_join(fact: DataFrame, dim: DataFrame, on: str, prefer: Sequence[str],
                where=None) -> DataFrame:
    """Keep fact rows whose key has a (latest) dimension row passing
    ``where``; never multiplies fact rows."""
    one = latest_per_key(dim, [on], list(prefer))
    if where is not None:
        one = one.where(where)
    return fact.join(one.select(on), on, "left_semi")


def broadcast_join(big: DataFrame, small: DataFrame, on: str | Sequence[str],
                   how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS,
                   known_rows: int | None = None) -> DataFrame:
    """Join with ``small`` broadcast when its size is within ``max_rows``.

    ``known_rows`` states a bound the caller already has (e.g. k for a
    top-k); otherwise the side is counted first. Beyond the limit the join
    is left to the planner (shuffle join, adaptive skew handling).
    """
    n = known_rows if known_rows is not None else small.count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def attach_details(ranked: DataFrame, details: DataFrame, on: str) -> DataFrame:
    """Give a few ranked rows their details, where there are any.

    The details are first cut to the ranked keys, so what is broadcast stays as
    small as the ranking, whatever the size of the details table.
    """
    ranked = materialize(ranked, "ranked")
    named = details.join(F.broadcast(ranked.select(on)), on, "left_semi")
    return ranked.join(F.broadcast(named), on, "left")


def cogroup(left: DataFrame, right: DataFrame, on: str, left_cols: Sequence[str],
            right_cols: Sequence[str], left_name: str = "left",
            right_name: str = "right") -> DataFrame:
    """One row per key present on both sides, with each side's rows as a
    sorted bag. Use it only when the bags are the result: one key's bag is
    one row."""
    lb = left.where(F.col(on).isNotNull()).groupBy(on).agg(bag(left_cols).alias(left_name))
    rb = right.where(F.col(on).isNotNull()).groupBy(on).agg(bag(right_cols).alias(right_name))
    return lb.join(rb, on)


def flatten_groups(groups: DataFrame, on: str, left_name: str = "left",
                   right_name: str = "right") -> DataFrame:
    """Per key, the cross product of its two bags back as flat rows (a
    cogroup followed by this equals the inner join of the two sides)."""
    one = groups.select(on, F.explode(left_name).alias("_l"), right_name)
    two = one.select(on, "_l", F.explode(right_name).alias("_r"))
    left_fields = [f.name for f in two.schema["_l"].dataType.fields if f.name != on]
    right_fields = [f.name for f in two.schema["_r"].dataType.fields
                    if f.name != on and f.name not in left_fields]
    return two.select(on, *[F.col("_l")[f].alias(f) for f in left_fields],
                      *[F.col("_r")[f].alias(f) for f in right_fields])
