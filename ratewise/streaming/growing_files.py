"""Review records from text files that are still growing.

Each micro-batch brings the next lines of some files. Only the fragment that is
still open at the end of a file's lines matters to later batches, so that is the
state: one row a file, with the fragment's text and where it began. The next
batch reads it as one line before its own. Within a batch, records are repaired
as in whole files, so no task needs all lines of a file.

Records, rejects and state are published a batch at a time under the batch's id.
A batch that runs again after a stop starts from the state before it and replaces
what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import materialize
from ratewise.sources import records
from ratewise.streaming.changelog import append_batch, read_snapshot, run_to_end, write_snapshot

# Per file: its lines so far, and its open fragment, if any.
STATE = "file string, n_lines long, start long, fragment string"


def _grown(lines: DataFrame, state: DataFrame) -> DataFrame:
    """Each file of the batch with its last line and the state before; an error if lines are missing."""
    grown = materialize(lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"), F.max("line_no").alias("last")
    ).join(state, "file", "left"), "grown-files")
    wrong = grown.where((F.col("first") != F.coalesce("n_lines", F.lit(0)) + 1)
                        | (F.col("last") - F.col("first") + 1 != F.col("n"))).first()
    if wrong:
        raise ValueError(f"lines of {wrong['file']} must follow the {wrong['n_lines'] or 0} before without gaps: "
                         f"found {wrong['n']} lines, numbered {wrong['first']} to {wrong['last']}")
    return grown


def _repair(lines: DataFrame, state: DataFrame, root: str, batch_id: int) -> None:
    """Publish the units that the batch completes, and the state after it."""
    lines = materialize(lines.select("file", "line_no", "line"), "grown-lines")
    files = _grown(lines, state)
    # A file's open fragment is read as one line that takes the number before the batch's.
    opened = lines.unionByName(files.where("fragment IS NOT NULL").select(
        "file", F.col("n_lines").alias("line_no"), F.col("fragment").alias("line")))
    before = files.select("file", F.col("n_lines").alias("line_no"), "start")
    units = materialize(
        records.recover_stretches(opened, 4).join(before, ["file", "line_no"], "left")
        .select("file", "line_no", F.coalesce("start", "line_no").alias("start"), "text", "status"), "grown-units")

    # A fragment that nothing followed is open; a complete line or an overflow after it would have closed it.
    last = units.groupBy("file").agg(F.max("line_no").alias("line_no"))
    open_now = materialize(units.where("status = 'too_few_fields'").join(last, ["file", "line_no"]).select(
        "file", "line_no", "start", F.col("text").alias("fragment")), "open-fragments")
    closed = units.join(open_now.select("file", "line_no"), ["file", "line_no"], "left_anti")
    _publish(closed.select("file", F.col("start").alias("line_no"), "text", "status"), root, batch_id)

    grown = files.select("file", F.col("last").alias("n_lines")).join(open_now.drop("line_no"), "file", "left")
    write_snapshot(state.join(files.select("file"), "file", "left_anti").unionByName(grown), f"{root}/state", batch_id)


def _publish(units: DataFrame, root: str, batch_id: int) -> None:
    typed = materialize(records.typed_reviews(units), "grown-reviews")
    append_batch(typed.where("status = 'record'").select(*records.REVIEW_FIELDS, "file", "line_no"),
                 f"{root}/records", batch_id)
    append_batch(typed.where("status <> 'record'").select("file", "line_no", "text", F.col("status").alias("reason")),
                 f"{root}/rejects", batch_id)


def _state(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    found = read_snapshot(spark, f"{root}/state", before_batch)
    return spark.createDataFrame([], STATE) if found is None else found


def follow_review_text(lines_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Take in the lines (file, line_no, line) that have arrived; return all records so far.

    Each record appears once, in the ``batch`` that brought its last line, with
    the number of its first. Rejected text is kept under ``root/rejects`` with its
    reason. Call it again with the same ``checkpoint`` whenever files have grown;
    the lines of a file must arrive in order.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _repair(batch, _state(batch.sparkSession, root, batch_id), root, batch_id)

    run_to_end(lines_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    return followed_reviews(lines_stream.sparkSession, root)


def followed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The records found so far, with the batch that completed each."""
    return _published(spark, root, "records", "review_id string, user_id string, business_id string, stars double, "
                      "file string, line_no long").withColumnRenamed("batch_id", "batch")


def rejected_text(spark: SparkSession, root: str, ended: bool = True) -> DataFrame:
    """Rejected text so far: (file, line_no, text, reason). If the files have ended,
    fragments that are still open count as rejected, too."""
    found = _published(spark, root, "rejects", "file string, line_no long, text string, reason string").drop("batch_id")
    left = _state(spark, root).where("fragment IS NOT NULL").select(
        "file", F.col("start").alias("line_no"), F.col("fragment").alias("text"), F.lit("too_few_fields").alias("reason"))
    return found.unionByName(left) if ended else found


def _published(spark: SparkSession, root: str, name: str, columns: str) -> DataFrame:
    schema = f"{columns}, batch_id long"
    if read_snapshot(spark, f"{root}/state") is None:  # no lines have arrived yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}")
