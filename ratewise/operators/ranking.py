"""Sorting, bounded top-k and ranking.

``top_k`` plans as ``TakeOrderedAndProject``: every partition keeps its own
k best rows and only k rows per partition reach the final merge, so no full
sort or single-partition shuffle happens. The rank is attached after the
limit, over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ratewise.session import materialize


def order_spec(desc: Sequence[str] = (), asc: Sequence[str] = (),
               desc_nulls_first: bool = False) -> list[Column]:
    """Descending keys first (nulls last), then ascending tie-breakers (nulls last)."""
    spec = [F.col(c).desc_nulls_first() if desc_nulls_first else F.col(c).desc_nulls_last()
            for c in desc]
    spec += [F.col(c).asc_nulls_last() for c in asc]
    return spec


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10,
          rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """The k first rows by ``order`` with a 1-based ``rank`` column.

    Ties are broken only by the given order; callers pass a total order.
    """
    limited = df.orderBy(*order).limit(int(k))
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast(rank_type))


def top_k_after(df: DataFrame, order: Sequence[Column], k: int = 5, skip: int = 1,
                rank_col: str = "rank") -> DataFrame:
    """Rows ``skip+1`` to ``skip+k`` by ``order``, ranked from 1."""
    limited = df.orderBy(*order).offset(int(skip)).limit(int(k))
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranks_around(df: DataFrame, order: Sequence[tuple[str, bool]], here: Row, n: int,
                 rank_col: str = "rank") -> DataFrame:
    """The row ``here`` of ``df`` with the ``n`` rows just before and just after it, ranked from 1.

    ``order`` names columns without nulls, each with whether greater values come first;
    together they tell all rows apart. Nothing is sorted as a whole: the rank is a count of the rows
    before ``here``, and its neighbours are the last of these and the first of the others.
    """
    earlier, same = F.lit(False), F.lit(True)
    for name, greater_first in order:
        value = F.lit(here[name])
        earlier = earlier | (same & (F.col(name) > value if greater_first else F.col(name) < value))
        same = same & (F.col(name) == value)
    forwards = [F.desc(name) if greater_first else F.asc(name) for name, greater_first in order]
    backwards = [F.asc(name) if greater_first else F.desc(name) for name, greater_first in order]
    before = df.where(earlier).count()
    near = df.where(earlier).orderBy(*backwards).limit(int(n)).unionByName(
        df.where(~earlier).orderBy(*forwards).limit(int(n) + 1))
    first = before - min(int(n), before)
    return near.withColumn(rank_col, F.row_number().over(Window.orderBy(*forwards)).cast("long") + F.lit(first))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The k first rows per group. Planned as ``WindowGroupLimit``: a partial
    per-partition limit runs before the shuffle, so a hot group never ships
    more than k rows from any partition."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= int(k))


def full_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """A dense 1..N position for every row in a global order, without
    funnelling the rows through one partition.

    The rows are range-partitioned and sorted by ``order`` (a distributed
    sort); each row's position is its index inside its partition plus the
    sizes of all earlier partitions. Only the per-partition counts -- one
    number per partition -- are combined across partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.withColumn("_mono", F.monotonically_increasing_id())
    # Materialise once in the shared checkpoint folder so the counts and the
    # indexed rows come from the very same partitions (and survive a lost
    # executor without re-sampling the range boundaries).
    sorted_df = materialize(sorted_df, "ranked")
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # _mono restarts at partition_id << 33 in every partition
    local_index = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + local_index + 1)
    return ranked.drop("_pid", "_mono", "_offset")
