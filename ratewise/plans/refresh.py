"""Nightly refresh: load new business and review text, merge it into the
keyed tables, and rebuild the ranked reports.

Rows recovered from tonight's text get load positions (``seq``) after the
greatest one in the keyed table, in the order of (file, line_no). Each table
keeps, per key, the row with the greatest position, so the tables of one night
are the input of the next, and loading the same text again changes no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators.keyed import upsert
from ratewise.plans import reviews as R
from ratewise.session import scratch_path
from ratewise.sources import delimited, tables
from ratewise.sources.records import business_units, review_units, store_units

def numbered_after(table: DataFrame, records: DataFrame) -> DataFrame:
    """Give records load positions greater than any in ``table``, ordered by (file, line_no)."""
    greatest = table.agg(F.max("seq")).first()[0] or 0
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = records.groupBy("file").agg(F.max("line_no").alias("n")).select(  # a row per file
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return records.join(files, "file").withColumn(
        "seq", F.lit(greatest) + F.col("before") + F.col("line_no"))


def merge_text(table: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """The keyed table after merging tonight's recovered records; those without a key stay out."""
    return upsert(table, numbered_after(table, records).select(*table.columns), [key])


def report_lines(df: DataFrame, report: str, cols: list[str]) -> DataFrame:
    """Tab-separated report lines (nulls empty, doubles in shortest form),
    tagged with the report name and rank."""
    return df.select(F.lit(report).alias("report"), F.col("rank").cast("long").alias("rank"),
                     delimited.joined_text(df, "\t", cols).alias("line"))


def nightly_review_refresh(spark: SparkSession, businesses: DataFrame, reviews: DataFrame,
                           business_lines: DataFrame, review_lines: DataFrame,
                           out_root: str) -> DataFrame:
    """Run the refresh and return the report lines (report, rank, line).

    ``out_root`` gets the keyed tables (``businesses``, ``reviews``), the reports, and
    under ``business_text`` and ``review_text`` the recovered and rejected units. Give
    each night a folder of its own: the last night's tables are still read while new
    ones are written.
    """
    new_biz, _ = store_units(business_units(business_lines), f"{out_root}/business_text")
    new_rev, _ = store_units(review_units(review_lines), f"{out_root}/review_text")
    merge_text(businesses, new_biz, "business_id").write.mode("overwrite").parquet(
        f"{out_root}/businesses")
    merge_text(reviews, new_rev, "review_id").write.mode("overwrite").parquet(
        f"{out_root}/reviews")
    biz = spark.read.parquet(f"{out_root}/businesses")
    rev = spark.read.parquet(f"{out_root}/reviews")
    region = R.top_rated_in_region(rev, biz)
    outside = R.most_reviewed_outside(rev, biz)
    details = R.top_rated_details(rev, biz)
    lines = (report_lines(region, "top_rated_in_region", R.BUSINESS_COLS + ["avg_stars"])
             .unionByName(report_lines(outside, "most_reviewed_outside",
                                       R.BUSINESS_COLS + ["n_reviews"]))
             .unionByName(report_lines(details, "top_rated_details",
                                       R.BUSINESS_COLS + ["avg_stars"])))
    lines.write.mode("overwrite").parquet(f"{out_root}/reports")
    return spark.read.parquet(f"{out_root}/reports")


def run_nightly_review_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return nightly_review_refresh(
        spark, tables.businesses(spark, folder), tables.reviews(spark, folder),
        tables.business_lines(spark, folder), tables.review_lines(spark, folder),
        scratch_path(spark, "nightly"))
