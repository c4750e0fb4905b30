"""Keyed tables with last-write-wins semantics.

A keyed table holds one row per primary key. Loading or merging rows keeps,
per key, the row with the greatest version (``seq``). The reduction is a
``max`` of (version, row), so it runs as a partial (map-side) aggregate followed
by one shuffle on the key: a key with millions of versions never ships more
than one row per input partition, and ships that row once.

Tables are stored as Parquet catalog tables. A point lookup benefits from
bucketing on the key; an equality lookup on a value column benefits from
partitioning by that column (partition pruning). Parquet tables have no
in-place MERGE, so an upsert writes a new version of the table and only then
swaps it in: readers keep seeing the previous version until the swap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


BUCKET_ROWS = 1_000_000  # rows that one bucket of a keyed table should hold
MAX_BUCKETS = 100_000    # Spark's default limit


def latest_per_key(df: DataFrame, key: Sequence[str], version: Sequence[str] | str = "seq",
                   reject_null_keys: bool = True) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (then the
    greatest whole row, so the result never depends on input order)."""
    key = list(key)
    version = [version] if isinstance(version, str) else list(version)
    if reject_null_keys:
        cond = None
        for k in key:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    latest = df.groupBy(*key).agg(F.max(F.struct(*[F.col(v) for v in version], row.alias("_row"))).alias("_latest"))
    return latest.select(*[F.col("_latest")["_row"][c].alias(c) for c in cols])


def upsert(current: DataFrame, batch: DataFrame, key: Sequence[str],
           version: Sequence[str] | str = "seq") -> DataFrame:
    """Merge ``batch`` into ``current``: per key the greatest version wins.

    Idempotent (merging the same batch twice equals once) and independent of
    how the rows were split between ``current`` and ``batch``.
    """
    return latest_per_key(current.unionByName(batch), key, version)


def create_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def buckets_for(n_rows: int) -> int:
    """Buckets for a keyed table of at most ``n_rows`` rows: 8 at least, and no more
    than Spark allows."""
    return min(MAX_BUCKETS, max(8, -(-n_rows // BUCKET_ROWS)))


def save_keyed(df: DataFrame, table: str, key: Sequence[str], buckets: int = 8,
               partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Write a keyed table, bucketed on its key (point lookups prune buckets)
    and optionally partitioned by a value column (equality lookups prune
    partitions)."""
    # Cluster rows by the bucket key first, so each bucket is one file per
    # table (or partition folder) rather than one per writing task.
    writer = df.repartition(int(buckets), *key).write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.bucketBy(int(buckets), *key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(table)


def lookup(spark: SparkSession, table: str, conditions: dict) -> DataFrame:
    """Rows of ``table`` equal to every ``column: value`` in ``conditions``.

    On a bucketed table an equality on the bucket key reads one bucket, and
    on a partitioned table an equality on the partition column reads one
    folder. Run the lookup inside :func:`bucket_pruning` so Spark keeps the
    bucketed scan for a plain filter."""
    df = spark.table(table)
    for column, value in conditions.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


class bucket_pruning:
    """Context in which scans of bucketed tables stay bucketed, so a filter
    on the bucket key prunes to one bucket (Spark otherwise drops the
    bucketed scan when no join or aggregate needs it)."""

    KEY = "spark.sql.sources.bucketing.autoBucketedScan.enabled"

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.prior = None

    def __enter__(self):
        self.prior = self.spark.conf.get(self.KEY)
        self.spark.conf.set(self.KEY, "false")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set(self.KEY, self.prior)
        return False


def truncate(spark: SparkSession, table: str) -> None:
    """Empty a table, keeping its schema."""
    spark.sql(f"TRUNCATE TABLE {table}")


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_namespace(spark: SparkSession, database: str) -> None:
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")
