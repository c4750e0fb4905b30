"""Ratings over time, from a review table whose index follows each merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.value_index import IndexedTable
from ratewise.session import materialize, scratch_path
from ratewise.sources import tables

REVIEW_INDEX_UPSERTS_SQL = """
WITH batches AS (SELECT CAST(i AS INTEGER) AS batch FROM range(4) AS t(i)),
state AS (
  SELECT batch, review_id, business_id, stars FROM batches JOIN reviews ON seq % 4 <= batch
  WHERE review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch, review_id ORDER BY seq DESC) = 1
), held AS (
  SELECT batches.batch, stars FROM batches JOIN (
    SELECT stars, min(batch) AS since FROM state WHERE stars IS NOT NULL GROUP BY stars) ON since <= batches.batch
), moves AS (
  SELECT now.batch, old.stars AS before, now.stars AS after
  FROM state AS now LEFT JOIN state AS old ON old.batch = now.batch - 1 AND old.review_id = now.review_id
  WHERE old.stars IS DISTINCT FROM now.stars
)
SELECT batch, stars,
  (SELECT count(*) FROM state s WHERE s.batch = held.batch AND s.stars = held.stars) AS n_reviews,
  (SELECT count(DISTINCT business_id) FROM state s WHERE s.batch = held.batch AND s.stars = held.stars) AS n_businesses,
  (SELECT count(*) FROM moves m WHERE m.batch = held.batch AND m.after = held.stars) AS entered,
  (SELECT count(*) FROM moves m WHERE m.batch = held.batch AND m.before = held.stars) AS dropped
FROM held
"""


def merge_and_count(reviews: IndexedTable, batch: DataFrame) -> DataFrame:
    """Merge a batch; then, for each rating that the index has held, count its reviews,
    their businesses, and the reviews that the merge gave or took from it."""
    changes = reviews.merge(batch).where(~F.col("before").eqNullSafe(F.col("after")))
    moves = changes.select(F.explode(F.array(
        F.struct(F.col("after").alias("stars"), F.lit(1).alias("entered"), F.lit(0).alias("dropped")),
        F.struct(F.col("before").alias("stars"), F.lit(0).alias("entered"), F.lit(1).alias("dropped")))).alias("m"))
    moved = moves.select("m.*").groupBy("stars").agg(F.sum("entered").alias("entered"), F.sum("dropped").alias("dropped"))
    counts = reviews.lookup().groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("business_id").alias("n_businesses"))
    held = batch.sparkSession.createDataFrame([(value,) for value in reviews.parts()], "stars double")
    return held.join(counts, "stars", "left").join(moved, "stars", "left").select(
        "stars", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_reviews", "n_businesses", "entered", "dropped")))


def review_index_upserts(reviews: DataFrame, root: str, n_batches: int = 4) -> DataFrame:
    """Merge reviews in batches, by load position modulo ``n_batches``, into an indexed
    table at ``root``; report each rating's counts after every merge."""
    table = IndexedTable(reviews.sparkSession, root, reviews.schema, "review_id", "stars")
    reports = []
    for i in range(n_batches):
        counts = merge_and_count(table, reviews.where(F.pmod("seq", F.lit(n_batches)) == i))
        # The next merge moves the index on, so the counts are kept as they are now.
        reports.append(materialize(counts.select(F.lit(i).alias("batch"), "*"), "rating-counts"))
    return reduce(DataFrame.unionByName, reports)


def run_review_index_upserts(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    return review_index_upserts(tables.reviews(spark, folder), scratch_path(spark, "indexed-reviews"), n_batches)
