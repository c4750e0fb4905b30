"""Folders of text exports as one row per line, with file and line number."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.session import materialize


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line) of every line of every UTF-8 text file below ``folder``.

    ``file`` is the path below the folder, with a leading slash. Lines end at a line
    feed and are otherwise kept as they are. Spark may read a large file in several
    blocks: a line's number is its place in its block plus the lines of earlier
    blocks, so no task needs a whole file.
    """
    root = urlparse(folder).path.rstrip("/")
    # Spark gives the path URL-encoded, but leaves plus signs as they are.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    # Written once, as the ids of a second read could differ.
    lines = materialize(lines.select(
        F.substring(path, F.locate(root, path) + len(root), F.length(path)).alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")), "export-lines")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(blocks, ["file", "block"]).select(
        "file", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "line")
