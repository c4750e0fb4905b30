"""Keyed business and review tables: last-write-wins loads, upserts, and
the load / lookup / truncate / drop life cycle of a keyed table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators import keyed
from ratewise.operators.ranking import full_rank
from ratewise.session import scratch_path
from ratewise.sources import tables

REVIEW_OUT = ["review_id", "user_id", "business_id", "stars", "seq"]


def latest_business_records(businesses: DataFrame) -> DataFrame:
    """The keyed business table: per business_id the row with the greatest
    seq, all four columns unchanged. Null keys are rejected. Idempotent and
    independent of row order and partitioning."""
    return keyed.latest_per_key(businesses, ["business_id"], "seq").select(
        "business_id", "full_address", "categories", "seq")


def run_latest_business_records(spark: SparkSession, folder: str) -> DataFrame:
    return latest_business_records(tables.businesses(spark, folder))


LATEST_BUSINESS_RECORDS_SQL = """
SELECT business_id, full_address, categories, seq FROM businesses
WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
"""


def merge_review_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the keyed review table (key review_id, version seq)."""
    return keyed.upsert(current.select(*REVIEW_OUT), batch.select(*REVIEW_OUT),
                        ["review_id"], "seq").select(*REVIEW_OUT)


def split_at_cutoff(reviews: DataFrame, cutoff: int):
    """The keyed table as of ``cutoff`` (one row per review id) and the
    later batch."""
    current = keyed.latest_per_key(reviews.where(F.col("seq") < cutoff), ["review_id"], "seq")
    batch = reviews.where(F.col("seq") >= cutoff)
    return current, batch


def merge_as_new_version(spark: SparkSession, current: DataFrame, batch: DataFrame,
                         table_root: str) -> DataFrame:
    """Write the current table and the merged result as two versions under
    ``table_root``; the current version stays readable until the merged one
    is complete, and the merged version is what is returned."""
    v1 = f"{table_root}/v1"
    v2 = f"{table_root}/v2"
    current.write.mode("overwrite").parquet(v1)
    merged = merge_review_batch(spark.read.parquet(v1), batch)
    merged.write.mode("overwrite").parquet(v2)
    return spark.read.parquet(v2)


def run_merge_review_batch(spark: SparkSession, folder: str, cutoff: int | None = None) -> DataFrame:
    """Cut the reviews at ``cutoff`` (default: the median seq), build the keyed
    table from the earlier rows, and merge the later rows as a new version."""
    reviews = tables.reviews(spark, folder)
    if cutoff is None:
        cutoff = reviews.agg(F.percentile_approx("seq", 0.5).alias("c")).first()["c"] or 0
    current, batch = split_at_cutoff(reviews, int(cutoff))
    return merge_as_new_version(spark, current, batch, scratch_path(spark, "review-table"))


LATEST_REVIEW_PER_ID_SQL = """
SELECT review_id, user_id, business_id, stars, seq FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1
"""


def reviews_keyed_by_user(reviews: DataFrame) -> DataFrame:
    """Keyed on (business_id, user_id): each reviewer's latest review of each
    business. Rows with a null business are rejected; null stars are kept."""
    return keyed.latest_per_key(reviews, ["business_id", "user_id"], "seq").select(*REVIEW_OUT)


def run_reviews_keyed_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return reviews_keyed_by_user(tables.reviews(spark, folder))


REVIEWS_KEYED_BY_USER_SQL = """
SELECT review_id, user_id, business_id, stars, seq FROM reviews
WHERE business_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY business_id, user_id ORDER BY seq DESC) = 1
"""


def _fresh_database(spark: SparkSession, prefix: str) -> str:
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    keyed.create_namespace(spark, name, scratch_path(spark, name))
    return name


def business_by_key(spark: SparkSession, businesses: DataFrame, business_id: str,
                    result_path: str | None = None) -> DataFrame:
    """Load businesses into a table keyed (bucketed) by business_id with last
    write wins, fetch one business by key, then truncate and drop the table.

    The fetched row is written out before the table is emptied, so the
    returned frame survives the truncate and drop.
    """
    db = _fresh_database(spark, "business_keyspace")
    table = f"{db}.businesses"
    latest = latest_business_records(businesses).select("business_id", "full_address",
                                                        "categories")
    keyed.save_keyed(latest, table, ["business_id"], keyed.buckets_for(businesses.count()))
    result_path = result_path or scratch_path(spark, "business-lookup")
    with keyed.bucket_pruning(spark):
        found = keyed.lookup(spark, table, {"business_id": business_id})
        found.write.mode("overwrite").parquet(result_path)
    keyed.truncate(spark, table)
    keyed.drop(spark, table)
    keyed.drop_namespace(spark, db)
    return spark.read.parquet(result_path)


def most_revised_business(businesses: DataFrame) -> str | None:
    """The business id with the most distinct versions (ties to the smallest id)."""
    row = (businesses.groupBy("business_id").agg(F.countDistinct("seq").alias("n"))
           .orderBy(F.col("n").desc(), F.col("business_id")).limit(1).first())
    return None if row is None else row["business_id"]


def run_business_by_key(spark: SparkSession, folder: str,
                        business_id: str | None = None) -> DataFrame:
    businesses = tables.businesses(spark, folder)
    if business_id is None:
        business_id = most_revised_business(businesses) or ""
    return business_by_key(spark, businesses, business_id)


def save_rated_reviews(spark: SparkSession, reviews: DataFrame, table: str, index: str) -> None:
    """Keep reviews keyed on (business_id, stars), the greatest seq winning.

    ``table`` is bucketed on business_id and stores each business's rows by stars
    descending; as bucketed tables sort upwards only, the order is kept in
    ``below_top``, the negated stars. ``index`` holds the same rows partitioned by
    stars, for lookups by rating. Rows with a null key are rejected.
    """
    buckets = keyed.buckets_for(reviews.count())
    latest = keyed.latest_per_key(reviews, ["business_id", "stars"], "seq").select(
        "review_id", "user_id", "business_id", "stars", (-F.col("stars")).alias("below_top"))
    keyed.save_keyed(latest, table, ["business_id"], buckets, sort_by=["business_id", "below_top"])
    spark.table(table).drop("below_top").write.partitionBy("stars").saveAsTable(index)


def reviews_by_rating(spark: SparkSession, reviews: DataFrame, stars: float = 4.0,
                      limit: int = 10, result_path: str | None = None) -> DataFrame:
    """Load reviews keyed on (business_id, stars), fetch up to ``limit`` rows
    with one rating, then truncate and drop the tables.

    A later review of a business with the same rating replaces the earlier one.
    The lookup reads only the index's partition of that rating.
    """
    db = _fresh_database(spark, "review_keyspace")
    table, index = f"{db}.rated_reviews", f"{db}.reviews_by_stars"
    save_rated_reviews(spark, reviews, table, index)
    found = (keyed.lookup(spark, index, {"stars": float(stars)})
             .orderBy("business_id").limit(int(limit))
             .select("review_id", "user_id", "business_id", "stars"))
    result_path = result_path or scratch_path(spark, "rating-lookup")
    found.write.mode("overwrite").parquet(result_path)
    for name in (index, table):
        keyed.truncate(spark, name)
        keyed.drop(spark, name)
    keyed.drop_namespace(spark, db)
    return spark.read.parquet(result_path)


def run_reviews_by_rating(spark: SparkSession, folder: str, stars: float = 4.0,
                          limit: int = 10) -> DataFrame:
    return reviews_by_rating(spark, tables.reviews(spark, folder), stars, limit)


REVIEWS_BY_RATING_SQL = """
WITH keyed AS (
  SELECT review_id, user_id, business_id, stars FROM reviews
  WHERE business_id IS NOT NULL AND stars IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id, stars ORDER BY seq DESC) = 1
)
SELECT review_id, user_id, business_id, stars FROM keyed
WHERE stars = 4.0 ORDER BY business_id LIMIT 10
"""


def business_change_history(businesses: DataFrame) -> DataFrame:
    """Every version of each business's address and categories, with the load
    positions between which it held (``to_seq`` is null for the current one).

    A version begins where the address or the categories differ from the load
    before. Rows that share a load position are copies and count once.
    """
    loads = businesses.groupBy("business_id", "seq").agg(
        F.max("full_address").alias("full_address"), F.max("categories").alias("categories"))
    in_order = Window.partitionBy("business_id").orderBy("seq")

    def same(name):
        return F.col(name).eqNullSafe(F.lag(name).over(in_order))

    begins = (F.row_number().over(in_order) == 1) | ~same("full_address") | ~same("categories")
    versions = loads.withColumn("begins", begins.cast("int")).withColumn(
        "version", F.sum("begins").over(in_order).cast("int")).groupBy("business_id", "version").agg(
        F.max("full_address").alias("full_address"), F.max("categories").alias("categories"),
        F.min("seq").alias("from_seq"), F.count(F.lit(1)).alias("n_loads"))
    following = Window.partitionBy("business_id").orderBy("version")
    return versions.select("business_id", "version", "full_address", "categories", "from_seq",
                           F.lead("from_seq").over(following).alias("to_seq"), "n_loads")


def run_business_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return business_change_history(tables.businesses(spark, folder))


BUSINESS_CHANGE_HISTORY_SQL = """
WITH loads AS (SELECT DISTINCT business_id, full_address, categories, seq FROM businesses),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1
                   OR full_address IS DISTINCT FROM lag(full_address) OVER w
                   OR categories IS DISTINCT FROM lag(categories) OVER w THEN 1 ELSE 0 END AS begins
  FROM loads WINDOW w AS (PARTITION BY business_id ORDER BY seq)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY business_id ORDER BY seq) AS version FROM marked
)
SELECT business_id, CAST(version AS INTEGER) AS version, any_value(full_address) AS full_address,
       any_value(categories) AS categories, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY business_id ORDER BY version) AS to_seq,
       count(*) AS n_loads
FROM numbered GROUP BY business_id, version
"""


def business_review_pages(reviews: DataFrame, size: int = 100) -> DataFrame:
    """All current reviews of every business, best first, in pages of ``size``.

    Reviews are ranked in one distributed sort, so a business with very many of
    them is spread over tasks and no row holds more than one page. Current reviews
    without a business or stars are rejected.
    """
    current = keyed.latest_per_key(reviews, ["review_id"], "seq").select(*REVIEW_OUT).where(
        F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    ranked = full_rank(current, [F.col("business_id").asc(), F.col("stars").desc(),
                                 F.col("seq").desc(), F.col("review_id").asc()], "position")
    first = ranked.groupBy("business_id").agg(F.min("position").alias("first"))
    place = F.col("position") - F.col("first")
    row = F.struct("position", "review_id", "user_id", "stars", "seq")
    pages = ranked.join(first, "business_id").groupBy(
        "business_id", (F.floor(place / F.lit(int(size))) + 1).alias("page")).agg(
        F.array_sort(F.collect_list(row)).alias("reviews"))
    return pages.select("business_id", "page", F.size("reviews").cast("long").alias("n_reviews"),
                        F.transform("reviews", lambda r: r.dropFields("position")).alias("reviews"))


def run_business_review_pages(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    return business_review_pages(tables.reviews(spark, folder), size)


BUSINESS_REVIEW_PAGES_SQL = """
WITH latest AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) = 1
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY stars DESC, seq DESC) - 1 AS place
  FROM latest WHERE business_id IS NOT NULL AND stars IS NOT NULL
)
SELECT business_id, place // 100 + 1 AS page, count(*) AS n_reviews,
       list({'review_id': review_id, 'user_id': user_id, 'stars': stars, 'seq': seq}
            ORDER BY place) AS reviews
FROM placed GROUP BY business_id, page
"""
