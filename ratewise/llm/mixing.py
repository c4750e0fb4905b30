"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the mix over its
share of the corpus. Every document is repeated a Poisson number of times with
that mean, drawn by inverting the distribution at a hash of its id, so documents
are decided alone, anywhere, and always alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.shards import text_size
from ratewise.llm.tables import load
from ratewise.session import materialize

FLATTENING = 0.7   # power of a source's size that gives its default weight
STEP = 64.0        # greatest mean inverted at once; Poisson draws add up
SEED = 7_919


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                 epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """Mean repetitions (``rate``) of each source, its size and its share of the mix.

    The mix is ``epochs`` times the corpus in bytes. Without ``weights`` shares
    follow size to the power ``FLATTENING``, which raises small sources; with
    them, sources that they don't name get nothing.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(text_size(F.col(text))).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        choice = F.lit(0.0)
        for name, weight in weights.items():
            choice = F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight)).otherwise(choice)
        weighed = sizes.withColumn("weight", choice)
    total = weighed.agg(F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights"))
    share = F.coalesce(F.try_divide("weight", "all_weights"), F.lit(0.0))
    return (weighed.join(F.broadcast(total)).withColumn("share", share)
            .select("source", "size", "share",
                    (F.col("share") * epochs * F.col("all_sizes") / F.col("size")).alias("rate")))


def poisson_bounds(mean: Column) -> Column:
    """The cumulative Poisson distribution from 0 up to where nothing is left."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")
    first = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    step = lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"),
        F.concat(s["sums"], F.array(F.element_at(s["sums"], -1) + s["p"] * mean / k)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), first, step, lambda s: s["sums"])


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, epochs: float = 1.0,
        seed: int = SEED, key: str = "doc_id", source: str = "source",
        text: str = "text", counter: str = "copy") -> DataFrame:
    """Repeat documents to the target weights and shuffle the copies globally.

    Adds the column ``counter``, which counts a document's copies from 1 (a column of that
    name is replaced). Some documents get no copy, as the distribution has it. A
    null source is a source of its own; rows that repeat an id are drawn alike.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / STEP)).cast("int")
    rates = materialize(
        source_rates(docs, weights, epochs, source, text)
        .select(F.col("source").alias("_source"), parts.alias("_parts"),
                poisson_bounds(F.col("rate") / parts).alias("_bounds")), "source-rates")
    uniform = lambda i: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), i), 11) / F.lit(2.0 ** 53)
    drawn = lambda i: F.size(F.filter("_bounds", lambda bound: bound <= uniform(i)))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("_parts")), F.lit(0), lambda n, i: n + drawn(i))
    docs = docs.drop(counter)
    return (docs.join(rates, docs[source].eqNullSafe(rates["_source"])).withColumn("_copies", copies)
            .where("_copies > 0").withColumn(counter, F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .withColumn("_order", F.xxhash64(F.lit(seed + 1), F.col(key), counter))
            .repartition("_order").sortWithinPartitions("_order").select(*docs.columns, counter))


def run_mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed to flattened source weights, in shuffled order."""
    return mix(load(spark, folder, "documents"))
