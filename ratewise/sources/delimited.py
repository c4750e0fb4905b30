"""Delimited text sources and sinks with a literal separator and no quoting.

Writing renders every column as text (null as an empty field, doubles in
their shortest round-trip form) and joins them with the separator; reading
splits each line on the literal separator and casts the fields to a declared
schema, empty fields becoming null. A row survives the round trip exactly
when no field contains the separator or a line break -- :func:`round_trips`
states that as a column so writers can reject such rows instead of
corrupting them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.functions.expressions import double_text, empty_to_null


def _field_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = double_text(c)
    return F.coalesce(c.cast("string"), F.lit(""))


def joined_text(df: DataFrame, sep: str, cols: list[str] | None = None) -> Column:
    """The columns ``cols`` (default all) rendered as one separator-joined text."""
    fields = [df.schema[c] for c in cols] if cols else list(df.schema.fields)
    return F.concat_ws(sep, *[_field_text(f) for f in fields])


def render_lines(df: DataFrame, sep: str) -> DataFrame:
    """One ``value`` line per row: fields joined by ``sep``, null as empty."""
    return df.select(joined_text(df, sep).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = "\t", overwrite: bool = True) -> None:
    """Write rows as separator-joined text lines, replacing earlier output
    when ``overwrite``."""
    render_lines(df, sep).write.mode("overwrite" if overwrite else "errorifexists").text(path)


def parse_lines(lines: DataFrame, schema: T.StructType, sep: str,
                value_col: str = "value") -> DataFrame:
    """Split text lines on the literal ``sep`` into ``schema`` (empty as null,
    missing trailing fields as null, casts that fail as null)."""
    parts = F.split(F.col(value_col), re.escape(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        text = empty_to_null(F.get(parts, i))
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = "^") -> DataFrame:
    """Read a folder of separator-delimited text with a declared schema."""
    return parse_lines(spark.read.text(path), schema, sep)


def round_trips(df: DataFrame, sep: str) -> Column:
    """True for rows that can be written and read back unchanged: no text
    field holds the separator or a line break, and no field would be split
    differently because it starts or ends with part of the separator, and
    no text field is empty (it would read back as null)."""
    ok = F.lit(True)
    rendered = [_field_text(f) for f in df.schema.fields]
    for f, text in zip(df.schema.fields, rendered):
        c = F.col(f.name)
        ok = ok & ~text.contains(sep) & ~text.contains("\n") & ~text.contains("\r")
        if isinstance(f.dataType, T.StringType):
            ok = ok & (c.isNull() | (c != ""))
    line = F.concat_ws(sep, *rendered)
    # A field ending (or starting) with a prefix of a multi-character
    # separator shifts the split point; compare the split with the fields.
    if len(sep) > 1:
        parts = F.split(line, re.escape(sep), -1)
        ok = ok & (F.size(parts) == len(rendered))
        for i, text in enumerate(rendered):
            ok = ok & (F.get(parts, i) == text)
    return ok


RATINGS_TEXT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_TEXT_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user::item::rating::ts`` lines as typed ratings."""
    return read_delimited(spark, path, RATINGS_TEXT_SCHEMA, sep="::")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """``item::title::genres`` lines; titles may hold commas, quotes and
    single colons."""
    return read_delimited(spark, path, MOVIES_TEXT_SCHEMA, sep="::")


def parse_matrix(lines: DataFrame, width: int | None = None,
                 value_col: str = "value") -> DataFrame:
    """Space-separated matrix lines (an id, then the row's values) as
    (item_id, features array<double>). With ``width``, rows of any other
    width are dropped; values that are missing or not numbers become null and
    keep their place."""
    parts = F.split(F.col(value_col), " ", -1)
    out = lines.select(
        F.get(parts, 0).try_cast("long").alias("item_id"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1),
                    lambda x: x.try_cast("double")).alias("features"))
    out = out.where(F.col("item_id").isNotNull())
    if width is not None:
        out = out.where(F.size("features") == int(width))
    return out


def read_matrix(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Read a dense item-by-user matrix from space-separated text."""
    return parse_matrix(spark.read.text(path), width)


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Write (item_id, features) as space-separated text lines, nulls as empty text."""
    line = F.concat_ws(" ", F.col("item_id").cast("string"),
                       F.array_join(F.transform("features", lambda x: x.cast("string")), " ", ""))
    matrix.select(line.alias("value")).write.mode("overwrite").text(path)


def matrix_long(matrix: DataFrame) -> DataFrame:
    """The long form of a dense matrix: (item_id, user_index, rating) for
    every non-zero entry."""
    return matrix.select("item_id", F.posexplode("features").alias("user_index", "rating")) \
        .where(F.col("rating") != 0)
