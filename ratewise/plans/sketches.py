"""Approximate statistics: distinct counts, quantiles and heavy hitters.

All are single aggregations with small per-partition state, so they cost
one narrow shuffle however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources import tables

# Base-2 logarithm of a distinct-count sketch's registers. With 2^14 the standard
# error is about 0.8%, so a 5% bound is six standard errors away.
SKETCH_LOG = 14


def approx_distinct_reviewers(reviews: DataFrame, log_registers: int = SKETCH_LOG) -> DataFrame:
    """Distinct reviewers per business, estimated with one sketch each.

    A sketch lists what it has seen until it has seen enough to need its registers, so
    businesses with few reviewers cost few bytes. Sketches are merged from partial ones,
    so a business with very many reviews is never gathered in one task. Null reviewers don't
    count; a business with no others has 0.
    """
    sketch = F.hll_sketch_agg("user_id", log_registers)
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.hll_sketch_estimate(sketch).alias("n_reviewers_est"))


def run_approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_reviewers(tables.reviews(spark, folder))


def approx_review_count_quantiles(reviews: DataFrame,
                                  qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of reviews per business (rank error about
    1/accuracy of the number of businesses)."""
    counts = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("c"))
    est = counts.agg(F.percentile_approx("c", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.inline(pairs)).select(F.col("q").cast("double"),
                                              F.col("value").cast("long"))


def run_approx_review_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_review_count_quantiles(tables.reviews(spark, folder))


def heavy_hitter_businesses(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all review rows, with counts.

    Counting per business is a partial aggregate (one row per business per
    partition), so the counts are exact at the cost of one small shuffle;
    the threshold needs only the total row count.
    """
    total = reviews.count()
    counts = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_est"))
    return counts.where(F.col("n_est") >= F.lit(share * total))


def run_heavy_hitter_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_businesses(tables.reviews(spark, folder))


HEAVY_HITTER_BUSINESSES_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_est FROM reviews
WHERE business_id IS NOT NULL GROUP BY business_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM reviews)
"""


def approx_distinct_users_items(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Sketch estimates of distinct users and distinct movies (one global
    aggregate; each partition ships two sketches)."""
    return ratings.agg(F.approx_count_distinct("user_id", rsd).alias("n_users_est"),
                       F.approx_count_distinct("item_id", rsd).alias("n_items_est"))


def run_approx_distinct_users_items(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_users_items(tables.ratings(spark, folder))
