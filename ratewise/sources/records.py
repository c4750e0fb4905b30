"""Record recovery from raw, line-oriented delimited text.

Exports of the business and review files are damaged in the usual ways:
records broken over several lines at an arbitrary character, extra or
missing fields, padded fields, blank lines, repeated lines and bad numbers.
Recovery rules, applied per file in line order:

* white-space-only lines are skipped (they neither start nor cut a record);
* a line is split on the separator, trailing empty fields not counted;
* a line with ``n`` or more fields is a record on its own and discards any
  pending fragment (``too_few_fields``); with more than ``n`` fields it is
  rejected as ``too_many_fields``;
* shorter lines are appended, with nothing between, to the pending
  fragment, which becomes a record at exactly ``n`` fields and is rejected
  (``too_many_fields``) above ``n``; a fragment still pending when a
  stand-alone line or the end of the file arrives is ``too_few_fields``.

Every non-blank line ends up in exactly one unit: an accepted record or a
rejected one, identified by the file and line number of its first line.

Scale: files can be very large (one file may hold a third of all lines), so
no step puts a whole file into one task. Stand-alone lines -- the vast
majority -- become units with plain column expressions and are never shuffled.
Only short lines move, grouped into the *runs* between two stand-alone lines.
Lines are numbered without gaps, so a line's number less its position among
the file's short lines is the number of stand-alone lines before it, which
names its run. Positions are counted in two levels: inside fixed-size chunks of
line numbers, then over per-chunk totals. Each run is folded in order with a
built-in higher-order ``aggregate``; a run longer than a few thousand lines is
folded in bounded chunks instead (see :mod:`ratewise.sources.long_runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.expressions import (
    empty_to_null, field_count, finite_decimal, is_blank, split_fields, trim_control,
)
from ratewise.session import materialize
from ratewise.sources.long_runs import fold_long_runs

# Lines per chunk in the two-level prefix scan: bounds the rows one window
# partition sees, independent of file size.
CHUNK_LINES = 1 << 20
# Runs of short lines longer than this are folded in chunks of this size
# (see long_runs), so no run puts more than this many lines in one group.
LONG_RUN_LINES = 4096

REVIEW_FIELDS = ["review_id", "user_id", "business_id", "stars"]
BUSINESS_FIELDS = ["business_id", "full_address", "categories"]


def check_numbering(lines: DataFrame) -> None:
    """Raise an error unless each file's lines are numbered 1, 2, 3, ... without gaps."""
    number = F.col("line_no")
    wrong = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"), F.min(number).alias("first"), F.max(number).alias("last")
    ).where(~(F.col("first").eqNullSafe(F.lit(1)) & F.col("last").eqNullSafe(F.col("n")))).first()
    if wrong:
        raise ValueError(f"lines of {wrong['file']} must be numbered from 1 without gaps: found "
                         f"{wrong['n']} lines, numbered {wrong['first']} to {wrong['last']}")


def _is_short(n_fields: int, sep: str):
    return is_blank("line") | (field_count("line", sep) < n_fields)


def short_lines(lines: DataFrame, n_fields: int, sep: str = "^") -> DataFrame:
    """The lines that are no record on their own, blank ones included."""
    return lines.select("file", "line_no", "line").where(_is_short(n_fields, sep))


def _with_runs(short: DataFrame, chunk_lines: int) -> DataFrame:
    """Add ``run``: the number of stand-alone lines before each short line in its file."""
    short = short.withColumn("chunk", F.floor(F.col("line_no") / F.lit(chunk_lines)))
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    before = short.groupBy("file", "chunk").agg(F.count(F.lit(1)).alias("n")).select(
        "file", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_chunk = F.row_number().over(Window.partitionBy("file", "chunk").orderBy("line_no"))
    return short.withColumn("position", in_chunk).join(before, ["file", "chunk"]).select(
        "file", "line_no", "line",
        (F.col("line_no") - F.col("before") - F.col("position")).alias("run"))


def _fold_runs(short: DataFrame, n_fields: int, sep: str) -> DataFrame:
    """Fold each run of short lines, in line order, into units."""
    runs = short.groupBy("file", "run").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    units = runs.select("file", F.explode(_fold_expression(int(n_fields), sep)).alias("u"))
    return units.select("file", "u.line_no", F.col("u.text").alias("text"),
                        F.col("u.status").alias("status"))


def _fold_expression(n: int, sep: str):
    """Built-in ``aggregate`` that folds a sorted array of (line_no, line)."""
    empty_units = F.array().cast(
        "array<struct<line_no: bigint, text: string, status: string>>")
    init = F.struct(F.lit(None).cast("string").alias("frag"),
                    F.lit(None).cast("long").alias("start"),
                    empty_units.alias("units"))

    def unit(start, text, status):
        return F.struct(start.alias("line_no"), text.alias("text"), F.lit(status).alias("status"))

    def merge(acc, x):
        frag2 = F.concat(F.coalesce(acc["frag"], F.lit("")), x["line"])
        start2 = F.coalesce(acc["start"], x["line_no"])
        cnt = field_count(frag2, sep)
        closed_units = F.when(cnt == n, F.array_append(acc["units"], unit(start2, frag2, "record"))) \
            .otherwise(F.array_append(acc["units"], unit(start2, frag2, "too_many_fields")))
        still_open = cnt < n
        return F.struct(
            F.when(still_open, frag2).alias("frag"),
            F.when(still_open, start2).alias("start"),
            F.when(still_open, acc["units"]).otherwise(closed_units).alias("units"),
        )

    def finish(acc):
        return F.when(acc["start"].isNull(), acc["units"]).otherwise(
            F.array_append(acc["units"], unit(acc["start"], acc["frag"], "too_few_fields")))

    return F.aggregate(F.col("lines"), init, merge, finish)


def recover_units(lines: DataFrame, n_fields: int, sep: str = "^",
                  chunk_lines: int = CHUNK_LINES, long_run: int = LONG_RUN_LINES) -> DataFrame:
    """Turn raw lines into units ``(file, line_no, text, status)``.

    ``status`` is ``record`` for a unit with exactly ``n_fields`` fields,
    or the reject reason ``too_many_fields`` / ``too_few_fields``.
    ``text`` is the unit's lines concatenated, untrimmed. Each file must be
    whole: an error is raised if its line numbers have gaps.
    """
    check_numbering(lines)
    return recover_stretches(lines, n_fields, sep, chunk_lines, long_run)


def recover_stretches(lines: DataFrame, n_fields: int, sep: str = "^",
                      chunk_lines: int = CHUNK_LINES, long_run: int = LONG_RUN_LINES) -> DataFrame:
    """:func:`recover_units` for one stretch of each file, numbered without gaps from any line on."""
    alone = lines.select("file", "line_no", "line").where(~_is_short(n_fields, sep)).select(
        "file", "line_no", F.col("line").alias("text"),
        F.when(field_count("line", sep) == n_fields, F.lit("record"))
         .otherwise(F.lit("too_many_fields")).alias("status"))

    # Short lines are a small share of the text; they are written once to the
    # shared checkpoint folder for the uses below.
    short = materialize(short_lines(lines, n_fields, sep), "short-lines")
    short = _with_runs(short, chunk_lines).where(~is_blank("line"))
    if len(sep) != 1:
        return alone.unionByName(_fold_runs(short, n_fields, sep))
    # Runs are a few lines in practice and are folded whole; a run longer
    # than ``long_run`` lines is folded in chunks of that many lines.
    sizes = short.groupBy("file", "run").agg(F.count(F.lit(1)).alias("_run_len"))
    long_keys = sizes.where(F.col("_run_len") > long_run).select("file", "run")
    if long_keys.limit(1).count() == 0:
        return alone.unionByName(_fold_runs(short, n_fields, sep))
    ordinary = short.join(long_keys, ["file", "run"], "left_anti")
    long = short.join(long_keys, ["file", "run"], "left_semi")
    folded = _fold_runs(ordinary, n_fields, sep).unionByName(
        fold_long_runs(long, n_fields, sep, long_run))
    return alone.unionByName(folded)


def typed_fields(units: DataFrame, names: list[str], sep: str = "^") -> DataFrame:
    """Split record units into trimmed named fields (empty becomes null).

    The split array is its own column, referenced by every field, so the
    split runs once per unit."""
    with_parts = units.withColumn("_parts", split_fields("text", sep))
    cols = [empty_to_null(trim_control(F.get(F.col("_parts"), i))).alias(name)
            for i, name in enumerate(names)]
    return with_parts.select("file", "line_no", "text", "status", *cols)


def review_units(review_lines: DataFrame, sep: str = "^") -> DataFrame:
    """All review units with typed fields and a final status.

    A record whose stars is not a finite decimal number gets ``bad_number``.
    """
    return typed_reviews(recover_units(review_lines, 4, sep), sep)


def typed_reviews(units: DataFrame, sep: str = "^") -> DataFrame:
    """Units of review text with typed fields and a final status."""
    units = typed_fields(units, REVIEW_FIELDS[:3] + ["stars_text"], sep)
    stars = finite_decimal("stars_text")
    return units.withColumn("stars", stars).withColumn(
        "status",
        F.when((F.col("status") == "record") & F.col("stars").isNull(), F.lit("bad_number"))
         .otherwise(F.col("status")))


def load_review_records(review_lines: DataFrame, sep: str = "^") -> DataFrame:
    """Accepted review records: review_id, user_id, business_id, stars, file, line_no."""
    units = review_units(review_lines, sep)
    return units.where(F.col("status") == "record").select(
        *REVIEW_FIELDS[:3], "stars", "file", "line_no")


def review_rejects(review_lines: DataFrame, sep: str = "^") -> DataFrame:
    """The review quarantine: file, line_no, text, reason."""
    units = review_units(review_lines, sep)
    return units.where(F.col("status") != "record").select(
        "file", "line_no", "text", F.col("status").alias("reason"))


def business_units(business_lines: DataFrame, sep: str = "^") -> DataFrame:
    """All business units with typed fields and a status."""
    return typed_fields(recover_units(business_lines, 3, sep), BUSINESS_FIELDS, sep)


def store_units(units: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed units to ``path`` in one pass; return the accepted records and
    the quarantine (file, line_no, text, reason), both read from there."""
    accepted = F.col("accepted")
    units = units.withColumn("accepted", F.col("status") == "record").withColumn(
        "text", F.when(~accepted, F.col("text")))
    units.write.mode("overwrite").partitionBy("accepted").parquet(path)
    stored = units.sparkSession.read.schema(units.schema).parquet(path)
    fields = [c for c in units.columns if c in {*REVIEW_FIELDS, *BUSINESS_FIELDS}]
    return (stored.where(accepted).select(*fields, "file", "line_no"),
            stored.where(~accepted).select("file", "line_no", "text",
                                           F.col("status").alias("reason")))


def load_business_records(business_lines: DataFrame, sep: str = "^") -> DataFrame:
    """Accepted business records: business_id, full_address, categories, file, line_no."""
    units = business_units(business_lines, sep)
    return units.where(F.col("status") == "record").select(*BUSINESS_FIELDS, "file", "line_no")


def business_rejects(business_lines: DataFrame, sep: str = "^") -> DataFrame:
    """The business quarantine: file, line_no, text, reason."""
    units = recover_units(business_lines, 3, sep)
    return units.where(F.col("status") != "record").select(
        "file", "line_no", "text", F.col("status").alias("reason"))
