"""Typed loading of the project's Parquet tables.

Each table has one declared schema; reads select exactly those columns so
later projections prune the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories", T.StringType()),
    T.StructField("seq", T.LongType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("seq", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

ITEM_USER_MATRIX = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.IntegerType())),
])

RATING_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
])

SCHEMAS = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "business_lines": TEXT_LINES,
    "review_lines": TEXT_LINES,
    "ratings": RATINGS,
    "movies": MOVIES,
    "item_user_matrix": ITEM_USER_MATRIX,
    "rating_requests": RATING_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared column order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def businesses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "businesses")


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def business_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "business_lines")


def review_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_lines")


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def item_user_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "item_user_matrix")


def rating_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_requests")
