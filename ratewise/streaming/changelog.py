"""Exactly-once publishing for micro-batch jobs.

A streaming job writes each micro-batch's output into a *changelog* folder,
partitioned by the batch id, with dynamic partition overwrite. When a batch
is replayed after a failure (Structured Streaming re-runs the last
uncommitted batch with the same id), its partition is replaced, never
duplicated. The current table is the latest row per key over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.sources.tables import SCHEMAS


def table_glob(folder: str, name: str) -> str:
    """A glob that matches exactly the table's Parquet file or folder (file
    streams need a glob or a directory, not a single file)."""
    return f"{folder.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the project tables as a file stream with its schema."""
    return path_stream(spark, table_glob(folder, name), SCHEMAS[name], max_files_per_trigger)


def path_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder (or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the batch's partition of the changelog at ``root``;
    re-running the same batch replaces its partition."""
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(root))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root)


def latest_view(spark: SparkSession, root: str, key: list[str]) -> DataFrame:
    """The current table: for each key, its row from the latest batch."""
    log = read_log(spark, root)
    cols = [c for c in log.columns if c != "batch_id"]
    row = F.struct(*[F.col(c) for c in cols])
    latest = log.groupBy(*key).agg(F.max_by(row, F.col("batch_id")).alias("_r"))
    return latest.select(*[F.col("_r")[c].alias(c) for c in cols])


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def _versions_path(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def read_snapshot(spark: SparkSession, root: str, before_batch: int | None = None):
    """The latest committed snapshot under ``root`` (before ``before_batch``
    when given), or None when there is none yet."""
    try:
        versions = spark.read.parquet(_versions_path(root))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) \
                or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    if before_batch is not None:
        versions = versions.where(F.col("batch_id") < int(before_batch))
    last = versions.agg(F.max("batch_id").alias("v")).first()["v"]
    if last is None:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/v={int(last)}")


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write ``df`` as the batch's snapshot and commit it; re-running a batch
    rewrites the same snapshot. Returns the written snapshot."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/v={int(batch_id)}"
    df.write.mode("overwrite").parquet(path)
    spark.createDataFrame([(int(batch_id),)], "batch_id long").write.mode("append").parquet(
        _versions_path(root))
    return spark.read.parquet(path)


def merge_snapshot(previous: DataFrame | None, changed: DataFrame, key: list[str]) -> DataFrame:
    """The previous snapshot with the changed keys replaced."""
    if previous is None:
        return changed
    return previous.join(changed.select(*key), key, "left_anti").unionByName(changed)
