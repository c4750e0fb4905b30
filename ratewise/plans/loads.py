"""Loads and round trips of delimited text: review and movie exports, and
an incremental, restartable load of review text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.operators.joins import broadcast_join
from ratewise.session import checkpoint_root, materialize, scratch_path
from ratewise.sources import delimited, records, tables

LINES_PER_RUN = 2_000_000_000  # lines that one run of the incremental load takes on

REVIEW_TEXT_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

MOVIE_TEXT_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


def review_text_round_trip(spark: SparkSession, reviews: DataFrame, path: str) -> DataFrame:
    """Write reviews as '^'-separated text (replacing earlier output) and read
    the folder back with the declared review schema."""
    rows = reviews.select(*[f.name for f in REVIEW_TEXT_SCHEMA.fields])
    delimited.write_delimited(rows, path, sep="^", overwrite=True)
    return delimited.read_delimited(spark, path, REVIEW_TEXT_SCHEMA, sep="^")


def run_review_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return review_text_round_trip(spark, tables.reviews(spark, folder),
                                  scratch_path(spark, "review-text"))


REVIEW_TEXT_ROUND_TRIP_SQL = """
SELECT review_id, user_id, business_id, stars FROM reviews
"""


def movie_text_round_trip(spark: SparkSession, movies: DataFrame, path: str,
                          rejects_path: str | None = None) -> DataFrame:
    """Write movies as ``item_id::title::genres`` text and read them back.

    Rows that cannot round-trip (a field holding '::' or a line break, or a
    title ending / genres starting with ':' so the split point moves) are
    written to ``rejects_path`` instead of the text folder.
    """
    rows = movies.select(*[f.name for f in MOVIE_TEXT_SCHEMA.fields])
    ok = delimited.round_trips(rows, "::")
    flagged = rows.withColumn("_ok", ok)
    if rejects_path:
        flagged.where(~F.col("_ok")).drop("_ok").write.mode("overwrite").parquet(rejects_path)
    delimited.write_delimited(flagged.where(F.col("_ok")).drop("_ok"), path, sep="::")
    return delimited.read_delimited(spark, path, MOVIE_TEXT_SCHEMA, sep="::")


def run_movie_text_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return movie_text_round_trip(spark, tables.movies(spark, folder),
                                 scratch_path(spark, "movie-text"),
                                 scratch_path(spark, "movie-text-rejects"))


MOVIE_TEXT_ROUND_TRIP_SQL = r"""
SELECT item_id, title, genres FROM movies
WHERE NOT contains(title, '::') AND NOT contains(genres, '::')
  AND NOT regexp_matches(title, '[\n\r]') AND NOT regexp_matches(genres, '[\n\r]')
  AND NOT ends_with(title, ':') AND NOT starts_with(title, ':')
  AND NOT ends_with(genres, ':') AND NOT starts_with(genres, ':')
  AND title <> '' AND genres <> ''
"""


# --------------------------------------------------------------------------
# Restartable incremental load
# --------------------------------------------------------------------------

def _done_files(spark: SparkSession, progress_path: str) -> DataFrame:
    try:
        return spark.read.parquet(progress_path).select("file").distinct()
    except Exception as exc:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "file string")
        raise


def load_review_files_once(spark: SparkSession, review_lines: DataFrame, out_root: str,
                           max_lines: int = LINES_PER_RUN) -> int:
    """One run of the incremental review load.

    Takes files not yet recorded as done, in name order, until they hold
    ``max_lines`` lines (the first whatever its size), recovers their
    records, and writes accepted records to ``out_root/records`` and
    rejected units to ``out_root/rejects``, both partitioned by a per-file
    key with dynamic partition overwrite -- so re-running a file replaces
    its output instead of duplicating it. Only after both writes succeed are
    the files appended to ``out_root/progress``. A run stopped at any point
    therefore leaves every file either fully recorded or safely redone.
    Returns the number of files processed.
    """
    checkpoint_root(spark)
    progress = f"{out_root}/progress"
    done = _done_files(spark, progress)
    sizes = review_lines.groupBy("file").agg(F.count(F.lit(1)).alias("n")).join(
        done, "file", "left_anti")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    pending = sizes.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(
        F.col("before") < max_lines).select("file")
    pending = materialize(pending, "pending-files")
    n = pending.count()
    if n == 0:
        return 0
    lines = broadcast_join(review_lines, pending, "file", "left_semi", known_rows=n)
    units = records.review_units(lines).withColumn("file_key", F.sha2("file", 256))
    units = materialize(units, "loaded-units")
    for part, columns, rows in (
            ("records", ["review_id", "user_id", "business_id", "stars"],
             F.col("status") == "record"),
            ("rejects", ["text", F.col("status").alias("reason")], F.col("status") != "record")):
        (units.where(rows).select(*columns, "file", "line_no", "file_key")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_key").parquet(f"{out_root}/{part}"))
    pending.write.mode("append").parquet(progress)
    return n


def load_review_files(spark: SparkSession, review_lines: DataFrame, out_root: str,
                      max_lines: int = LINES_PER_RUN) -> DataFrame:
    """Run the incremental load until every file is done; return the records."""
    while load_review_files_once(spark, review_lines, out_root, max_lines) > 0:
        pass
    return read_loaded_reviews(spark, out_root)


def read_loaded_reviews(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/records").select(
        "review_id", "user_id", "business_id", "stars", "file", "line_no")


def run_resumable_review_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the review text in runs of many files, restarting until all are done."""
    return load_review_files(spark, tables.review_lines(spark, folder),
                             scratch_path(spark, "review-load"))
