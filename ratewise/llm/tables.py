"""Loading of the corpus tables and joins that leave most texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import table_path

# Slots of the broadcast pre-filter: its size is bounded by this number of rows.
SLOTS = 1 << 20


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, with all its columns."""
    return spark.read.parquet(table_path(folder, name))


def split_by_ids(docs: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Documents that may be among ``ids``, and those that certainly aren't.

    Ids are hashed to a fixed number of slots, so what is broadcast has a
    constant bound. Only the first part needs a shuffle to join the ids; a few
    documents in it may share a slot with an id without being one.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(SLOTS)).cast("int")
    used = F.broadcast(ids.select(slot(F.col(key)).alias("_slot")).distinct())
    marked = docs.withColumn("_slot", slot(F.col(key)))
    return (marked.join(used, "_slot", "left_semi").drop("_slot"),
            marked.join(used, "_slot", "left_anti").drop("_slot"))
