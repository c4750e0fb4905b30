"""Structured Streaming jobs over arriving review, business and rating files.

Every job keeps its progress in a Structured Streaming checkpoint and
publishes through a changelog (see :mod:`ratewise.streaming.changelog`), so
it can be stopped at any point and restarted from its checkpoint without
losing or duplicating rows. Jobs run with an available-now trigger: process
everything that has arrived, then stop; schedule them, or switch to a
processing-time trigger for a long-running stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.expressions import whole_match
from ratewise.operators.ranking import order_spec, top_k
from ratewise.session import materialize, scratch_path
from ratewise.sources import records
from ratewise.streaming.changelog import (append_batch, latest_view, merge_snapshot, read_snapshot,
                                          run_to_end, table_stream, write_snapshot)

REGION = ".*CA.*"
# Ratings can arrive up to this many days after their timestamp.
LATENESS_DAYS = 40


def _start(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
           name: str | None = None):
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    return writer.start()


# --------------------------------------------------------------------------
# Review text ingest
# --------------------------------------------------------------------------

def ingest_review_text(lines_stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Recover typed review records from a stream of raw line files.

    Each micro-batch must hold whole text files (record repair never spans
    two files). Accepted records are appended to ``out_root/records`` and
    rejected units, with their reason, to ``out_root/rejects``.
    """
    spark = lines_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = records.review_units(batch).persist()
        append_batch(units.where(F.col("status") == "record").select(
            "review_id", "user_id", "business_id", "stars", "file", "line_no"),
            f"{out_root}/records", batch_id)
        append_batch(units.where(F.col("status") != "record").select(
            "file", "line_no", "text", F.col("status").alias("reason")),
            f"{out_root}/rejects", batch_id)
        units.unpersist()

    run_to_end(_start(lines_stream, handle, checkpoint))
    return ingested_reviews(spark, out_root)


def ingested_reviews(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/records").select(
        "review_id", "user_id", "business_id", "stars", "file", "line_no")


def run_stream_review_text_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw review files into typed records and a quarantine, restartable from a checkpoint."""
    return ingest_review_text(table_stream(spark, folder, "review_lines"),
                              scratch_path(spark, "stream-ingest"),
                              scratch_path(spark, "stream-ingest-ckpt"))


# --------------------------------------------------------------------------
# Running per-business statistics
# --------------------------------------------------------------------------

def business_running_stats(reviews_stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Per-business row count, rated count and mean stars, kept in the
    streaming state store and published as updated rows after each batch."""
    spark = reviews_stream.sparkSession
    stats = reviews_stream.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("stars").alias("n_reviews"),
        F.sum("stars").alias("sum_stars"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, out_root, batch_id)

    run_to_end(_start(stats, handle, checkpoint, "update"))
    return current_business_stats(spark, out_root)


def current_business_stats(spark: SparkSession, out_root: str) -> DataFrame:
    cur = latest_view(spark, out_root, ["business_id"])
    return cur.select("business_id", "n_rows", "n_reviews",
                      (F.col("sum_stars") / F.col("n_reviews")).alias("mean_stars"))


def run_stream_business_running_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the reviews and keep per-business counts and mean stars up to date."""
    return business_running_stats(table_stream(spark, folder, "reviews"),
                                  scratch_path(spark, "stream-stats"),
                                  scratch_path(spark, "stream-stats-ckpt"))


BUSINESS_RUNNING_STATS_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(stars) AS BIGINT) AS n_reviews,
       avg(stars) AS mean_stars
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""


# --------------------------------------------------------------------------
# Keyed review upsert
# --------------------------------------------------------------------------

REVIEW_COLS = ["review_id", "user_id", "business_id", "stars", "seq"]


def review_upsert(reviews_stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Keep the latest version (greatest seq) of every review id. The state
    store holds one row per id; stale arrivals never replace a newer row."""
    spark = reviews_stream.sparkSession
    row = F.struct(*[F.col(c) for c in REVIEW_COLS])
    latest = reviews_stream.groupBy("review_id").agg(
        F.max_by(row, F.struct(F.col("seq"), row)).alias("r")).select(
        *[F.col("r")[c].alias(c) for c in REVIEW_COLS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, out_root, batch_id)

    run_to_end(_start(latest, handle, checkpoint, "update"))
    return latest_view(spark, out_root, ["review_id"]).select(*REVIEW_COLS)


def run_stream_review_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream review rows into the keyed review table, latest seq winning per review id."""
    return review_upsert(table_stream(spark, folder, "reviews"),
                         scratch_path(spark, "stream-upsert"),
                         scratch_path(spark, "stream-upsert-ckpt"))


# --------------------------------------------------------------------------
# Daily rating counts with late rows
# --------------------------------------------------------------------------

def daily_rating_counts(ratings_stream: DataFrame, out_root: str, checkpoint: str,
                        lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Per UTC day of ts: rows, distinct users and mean rating; rows up to
    ``lateness_days`` late are counted in their own day.

    The state store keeps running (rows, star sum) per (day, user) under an
    event-time watermark one day wider than the lateness bound, so a day's
    state is dropped only once no row can still arrive for it. Each batch
    merges the (day, user) totals it changed into a table partitioned by
    day, rewriting only the day partitions it touched (at most the lateness
    window plus new days), and republishes those days; the final table is
    the latest published row per day.
    """
    spark = ratings_stream.sparkSession
    timed = ratings_stream.withColumn("event_time", F.timestamp_seconds("ts")) \
        .withWatermark("event_time", f"{int(lateness_days) + 1} days")
    per_user_day = timed.groupBy(F.window("event_time", "1 day").alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("sum_rating"))

    pairs_root = f"{out_root}/pairs"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # UTC calendar day straight from epoch seconds, whatever the session time zone
        day = F.date_from_unix_date(
            F.floor(F.unix_seconds(F.col("w.start")) / F.lit(86400)).cast("int"))
        changed = materialize(batch.select(day.alias("day"), "user_id", "n_rows", "sum_rating"),
                              "daily-changed", spark)
        touched = [r["day"] for r in changed.select("day").distinct().collect()]
        if not touched:
            return
        try:
            existing = spark.read.parquet(pairs_root).where(F.col("day").isin(touched)) \
                .select(F.col("day").cast("date").alias("day"), "user_id", "n_rows", "sum_rating")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            existing = None
        merged = merge_snapshot(existing, changed, ["day", "user_id"])
        if existing is not None:  # it reads the partitions that it will replace
            merged = materialize(merged, "daily-merged")
        # Each day goes to one task, or to a few if it is large, so that it gets few files.
        (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(pairs_root))
        days = merged.groupBy("day").agg(
            F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_users"),
            F.sum("sum_rating").alias("sum_rating"))
        append_batch(days.select("day", F.col("n_rows").cast("long"), "n_users",
                                 (F.col("sum_rating") / F.col("n_rows")).alias("mean_rating")),
                     f"{out_root}/days", batch_id)

    run_to_end(_start(per_user_day, handle, checkpoint, "update"))
    return latest_view(spark, f"{out_root}/days", ["day"]).select(
        "day", "n_rows", "n_users", "mean_rating")


def run_stream_daily_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ratings and keep daily counts, distinct users and mean rating, late rows included."""
    return daily_rating_counts(table_stream(spark, folder, "ratings"),
                               scratch_path(spark, "stream-daily"),
                               scratch_path(spark, "stream-daily-ckpt"))


DAILY_RATING_COUNTS_SQL = """
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""


# --------------------------------------------------------------------------
# Region top ten over two streams
# --------------------------------------------------------------------------

def top_rated_in_region_stream(reviews_stream: DataFrame, businesses_stream: DataFrame,
                               out_root: str, checkpoint: str, regex: str = REGION,
                               k: int = 10) -> DataFrame:
    """Maintain the region top-k while reviews and business rows stream in.

    Both streams are merged into one keyed stream; the state store keeps per
    business the star sum and count and the set of its matching business
    rows. Each batch merges the changed businesses into a compacted
    per-business snapshot (one row per business, so the cost of a batch
    does not grow with the stream's history) and republishes the top-k
    computed from it.
    """
    spark = reviews_stream.sparkSession
    rev = reviews_stream.where(F.col("business_id").isNotNull()).select(
        "business_id", F.lit(None).cast("string").alias("full_address"),
        F.lit(None).cast("string").alias("categories"), "stars", F.lit(True).alias("is_review"))
    biz = businesses_stream.where(whole_match("full_address", regex)).select(
        "business_id", "full_address", "categories", F.lit(None).cast("double").alias("stars"),
        F.lit(False).alias("is_review"))
    merged = rev.unionByName(biz)
    state = merged.groupBy("business_id").agg(
        F.sum("stars").alias("sum_stars"), F.count("stars").alias("n_stars"),
        F.count(F.when(F.col("is_review"), F.lit(1))).alias("n_review_rows"),
        F.collect_set(F.when(~F.col("is_review"), F.struct("full_address", "categories")))
        .alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = read_snapshot(spark, f"{out_root}/state", batch_id)
        current = write_snapshot(merge_snapshot(previous, batch, ["business_id"]),
                                 f"{out_root}/state", batch_id)
        current = current.where(F.col("n_review_rows") > 0)
        rows = current.select("business_id", F.explode("rows").alias("r"),
                              (F.col("sum_stars") / F.col("n_stars")).alias("avg_stars"))
        rows = rows.select("business_id", "r.full_address", "r.categories", "avg_stars")
        ten = top_k(rows.distinct(),
                    order_spec(desc=["avg_stars"], asc=["business_id", "full_address",
                                                        "categories"]), k)
        append_batch(ten, f"{out_root}/top", batch_id)

    run_to_end(_start(state, handle, checkpoint, "update"))
    return published_top(spark, out_root)


def published_top(spark: SparkSession, out_root: str) -> DataFrame:
    top = spark.read.parquet(f"{out_root}/top")
    last = top.agg(F.max("batch_id").alias("b"))
    return top.join(last, top["batch_id"] == last["b"], "left_semi").select(
        "business_id", "full_address", "categories", "avg_stars", "rank")


def run_stream_top_rated_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stream reviews and business rows and keep the region top ten by mean stars."""
    return top_rated_in_region_stream(table_stream(spark, folder, "reviews"),
                                      table_stream(spark, folder, "businesses"),
                                      scratch_path(spark, "stream-top"),
                                      scratch_path(spark, "stream-top-ckpt"))
