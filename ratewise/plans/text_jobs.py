"""Jobs over the raw '^'-separated business and review text.

The raw files are given as line tables (file, line_no, line). Loading
recovers records broken over lines and quarantines bad ones (see
:mod:`ratewise.sources.records`); the rankings here then work on the
recovered records exactly as they would on the typed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.expressions import is_blank, split_fields, trim_control
from ratewise.operators.aggregates import floor_mean
from ratewise.operators.joins import broadcast_join, lookup_join
from ratewise.operators.keyed import latest_per_key
from ratewise.operators.ranking import order_spec, top_k
from ratewise.session import scratch_path
from ratewise.sources import records, tables


def load_review_text(review_lines: DataFrame) -> DataFrame:
    """Typed review records recovered from raw text."""
    return records.load_review_records(review_lines)


def load_business_text(business_lines: DataFrame) -> DataFrame:
    """Typed business records recovered from raw text."""
    return records.load_business_records(business_lines)


def review_text_rejects(review_lines: DataFrame) -> DataFrame:
    return records.review_rejects(review_lines)


def business_text_rejects(business_lines: DataFrame) -> DataFrame:
    return records.business_rejects(business_lines)


def run_load_review_text(spark: SparkSession, folder: str,
                         out_path: str | None = None) -> DataFrame:
    """Typed review records recovered from raw text; they and the rejected units are
    written to ``out_path`` in one pass."""
    units = records.review_units(tables.review_lines(spark, folder))
    return records.store_units(units, out_path or scratch_path(spark, "review-text"))[0]


def run_load_business_text(spark: SparkSession, folder: str,
                           out_path: str | None = None) -> DataFrame:
    """Typed business records recovered from raw text; they and the rejected units are
    written to ``out_path`` in one pass."""
    units = records.business_units(tables.business_lines(spark, folder))
    return records.store_units(units, out_path or scratch_path(spark, "business-text"))[0]


def run_review_text_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the raw review text: every rejected unit with its reason."""
    return review_text_rejects(tables.review_lines(spark, folder))


def run_business_text_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the raw business text: every rejected unit with its reason."""
    return business_text_rejects(tables.business_lines(spark, folder))


def ids_in_city(business_lines: DataFrame, text: str = "Palo Alto") -> DataFrame:
    """Ids of business lines whose address field contains ``text``.

    A map-only job: lines with other than exactly three fields are skipped
    (no repair of broken lines), duplicates are kept.
    """
    fields = split_fields("line", "^")
    return business_lines.select(fields.alias("f")).where(
        (F.size("f") == 3) & F.get(F.col("f"), 1).contains(F.lit(text))
    ).select(trim_control(F.get(F.col("f"), 0)).alias("business_id"))


def run_ids_in_city(spark: SparkSession, folder: str, text: str = "Palo Alto") -> DataFrame:
    return ids_in_city(tables.business_lines(spark, folder), text)


def latest_business_records(business_records: DataFrame) -> DataFrame:
    """One recovered business record per id: the last one (greatest file,
    then line_no)."""
    return latest_per_key(business_records.where(F.col("business_id").isNotNull()),
                          ["business_id"], ["file", "line_no"])


def top_rated_floor(review_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k businesses with the best whole-star mean over recovered review
    records (records with an empty business id are dropped)."""
    recs = load_review_text(review_lines).where(F.col("business_id").isNotNull())
    means = recs.groupBy("business_id").agg(floor_mean("stars").alias("avg_stars"))
    return top_k(means, order_spec(desc=["avg_stars"], asc=["business_id"]), k)


def run_top_rated_floor(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_floor(tables.review_lines(spark, folder), k)


def top_rated_floor_details(review_lines: DataFrame, business_lines: DataFrame,
                            k: int = 10) -> DataFrame:
    """Rank by whole-star mean first, then give each ranked id its last
    business record; ids without one drop out. The k ranked ids are
    broadcast to cut the business records down before the reduction."""
    ranked = top_rated_floor(review_lines, k)
    biz = broadcast_join(load_business_text(business_lines), ranked.select("business_id"),
                         "business_id", "left_semi", known_rows=k)
    latest = latest_business_records(biz).select("business_id", "full_address", "categories")
    return broadcast_join(latest, ranked, "business_id", known_rows=k).select(
        "business_id", "full_address", "categories", "avg_stars", "rank")


def run_top_rated_floor_details(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_floor_details(tables.review_lines(spark, folder),
                                   tables.business_lines(spark, folder), k)


def ratings_in_city(review_lines: DataFrame, business_lines: DataFrame,
                    text: str = "Stanford,") -> DataFrame:
    """Reviewer and stars of every recovered review whose business's last
    record has an address containing ``text``.

    The business side has one row per id, so a business listed twice never
    doubles its reviews (a lookup join, never a multiplying one)."""
    businesses = load_business_text(business_lines).where(F.col("business_id").isNotNull())
    revs = load_review_text(review_lines)
    return lookup_join(revs, businesses, "business_id", ["file", "line_no"],
                       F.col("full_address").contains(F.lit(text))).select("user_id", "stars")


def run_ratings_in_city(spark: SparkSession, folder: str, text: str = "Stanford,") -> DataFrame:
    return ratings_in_city(tables.review_lines(spark, folder),
                           tables.business_lines(spark, folder), text)


IDS_IN_CITY_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(line, '\^+$', ''), '^') AS parts,
         regexp_replace(line, '\^+$', '') AS stripped
  FROM business_lines
)
SELECT regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS business_id
FROM f
WHERE stripped <> '' AND len(parts) = 3 AND contains(parts[2], 'Palo Alto')
"""


def review_load_audit(review_lines: DataFrame) -> DataFrame:
    """Per raw review file: lines, blank lines, accepted records and rejected
    units by reason -- a quality report to watch exports over time.

    Both sides are per-file aggregates (partial before the shuffle), joined
    on the file name."""
    lines = review_lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_blank("line"), F.lit(1))).alias("n_blank"))
    units = records.review_units(review_lines)
    status = F.col("status")
    per_file = units.groupBy("file").agg(
        F.count(F.when(status == "record", F.lit(1))).alias("n_records"),
        F.count(F.when(status == "too_many_fields", F.lit(1))).alias("n_too_many_fields"),
        F.count(F.when(status == "too_few_fields", F.lit(1))).alias("n_too_few_fields"),
        F.count(F.when(status == "bad_number", F.lit(1))).alias("n_bad_number"))
    out = lines.join(per_file, "file", "left")
    counts = ["n_records", "n_too_many_fields", "n_too_few_fields", "n_bad_number"]
    return out.select("file", "n_lines", "n_blank",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def run_review_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return review_load_audit(tables.review_lines(spark, folder))
