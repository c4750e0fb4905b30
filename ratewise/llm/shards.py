"""Shuffled training shards: a two-pass external shuffle.

The first pass scatters records by seeded hashes into shards and, within each,
into buckets small enough for memory. It is written, so that every later step
sees the same buckets. The second shuffles every bucket on its
own (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes buckets one after
another, so no task holds more than its buckets and no global sort is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import load
from ratewise.session import materialize

SHARDS = 16
BUCKET_BYTES = 8 << 20
SEED = 20_240_229


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard whose hash with the key is greatest.

    With one shard more, a key stays or moves to the new one.
    """
    bids = F.array(*(F.xxhash64(F.lit(seed), F.lit(i), key) for i in range(shards)))
    return (F.array_position(bids, F.array_max(bids)) - 1).cast("int")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and its terminator; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED,
                    bucket_bytes: int = BUCKET_BYTES, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Give every record a ``shard`` and a ``slot``, its place in that shard.

    Only the key and the number of shards decide the shard, so equal texts
    spread out and a corpus can grow by a shard cheaply. Slots count from 0
    without gaps. Null keys count as one key. Rows that repeat a key share a
    shard, but spread over its buckets. ``shard`` and ``slot`` replace columns of those names.
    """
    docs = docs.drop("shard", "slot")
    shard = shard_of(F.col(key), shards, seed)
    sizes = dict(docs.groupBy(shard).agg(F.sum(text_size(F.col(text)))).collect())  # one row a shard
    buckets = F.array(*(F.lit(max(1, -(-sizes.get(i, 0) // bucket_bytes))) for i in range(shards)))
    # A row's number tells apart rows that repeat a key and its text.
    salted = F.xxhash64(F.lit(seed + 1), key, text, F.monotonically_increasing_id())
    placed = materialize(docs.select(F.struct(*docs.columns).alias("_row"), shard.alias("shard"), salted.alias("_salted"))
                         .select("_row", "shard", "_salted", F.pmod("_salted", F.get(buckets, "shard")).alias("_bucket")),
                         "placed-records")
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "_bucket").count()
              .select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    # Records go to their buckets once, unaggregated; each bucket is then gathered in place. They arrive
    # in any order, and a task may run twice, so their hashes put them in order before the shuffle.
    gathered = (placed.repartition("shard", "_bucket").sortWithinPartitions("_salted").groupBy("shard", "_bucket")
                .agg(F.shuffle(F.collect_list("_row"), F.lit(seed)).alias("_rows")))
    return (gathered.join(starts, ["shard", "_bucket"])
            .select("shard", "_start", F.posexplode("_rows").alias("_at", "_row"))
            .select("_row.*", "shard", (F.col("_start") + F.col("_at")).alias("slot")))


def write_shards(shuffled: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write a new folder with one Parquet file a shard, records in slot order."""
    (shuffled.repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def run_shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size and digest, its shard and slot, and its shard among one more."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    return shuffled_shards(docs).select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
