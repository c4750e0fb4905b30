"""The pairs of groups that share the most members, without listing all pairs.

Businesses share reviewers. One reviewer of n businesses alone joins n*(n-1)/2 pairs,
nearly all of which share little else. Three facts keep them out, and
none of them loses a pair that could be among the best:

* The largest groups are compared first. The k-th best of their pairs is a
  floor: a better pair shares at least as many members.
* A pair can't share more members than its smaller group has, so groups smaller
  than the floor are left out.
* A pair that shares ``floor`` members shares at least one that is not among the
  ``floor - 1`` members with the most groups. So pairs are formed by all
  other members, and those few are only counted for pairs that they can lift to the floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.ranking import top_k
from ratewise.session import materialize
from ratewise.sources import tables

LEADERS = 100       # largest groups, whose pairs set the floor
MEETING_ROWS = 256  # groups of one member that one join key holds


def _meetings(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Per pair (a, b) with a from ``rows``, b from ``others`` and a < b: the members they share (``shared``).

    Both sides are (g, m). A member with many groups is cut into chunks that meet each other
    chunk by chunk, so no task forms all of its pairs.
    """
    chunks = (others.groupBy("m").agg(F.ceil(F.count("*") / MEETING_ROWS).cast("int").alias("n")))
    own = F.pmod(F.xxhash64("g"), F.col("n")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    left = rows.join(chunks, "m").select("m", F.col("g").alias("a"), own.alias("i"), every.alias("j"))
    right = others.join(chunks, "m").select("m", F.col("g").alias("b"), every.alias("i"), own.alias("j"))
    return left.join(right, ["m", "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, [F.desc("shared"), F.asc("a"), F.asc("b")], k)


def _pairs_from(rows: DataFrame, sizes: DataFrame, floor: int) -> DataFrame:
    """All pairs that share at least ``floor`` members (2 or more)."""
    able = materialize(rows.join(sizes.where(F.col("size") >= floor), "g", "left_semi"), "able-groups")
    broadest = able.groupBy("m").count().orderBy(F.desc("count"), "m").limit(floor - 1).select("m")
    broadest = materialize(broadest, "broadest-members")
    broad = materialize(able.join(broadest, "m", "left_semi"), "broad-rows")
    rest = able.join(broadest, "m", "left_anti")
    held = broad.groupBy("g").agg(F.count("*").alias("held"))
    many = lambda side: F.coalesce(F.col(f"held_{side}"), F.lit(0))
    found = _meetings(rest, rest)
    for side in "ab":
        found = found.join(held.select(F.col("g").alias(side), F.col("held").alias(f"held_{side}")), side, "left")
    found = materialize(found.where(F.col("shared") + F.least(many("a"), many("b")) >= floor)
                        .select("a", "b", "shared"), "possible-pairs")
    lifted = (found.join(broad.select(F.col("g").alias("a"), "m"), "a")
              .join(broad.select(F.col("g").alias("b"), "m"), ["b", "m"])
              .groupBy("a", "b").agg(F.count("*").alias("more")))
    return found.join(lifted, ["a", "b"], "left").select(
        "a", "b", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared")).where(F.col("shared") >= floor)


def top_shared_pairs(memberships: DataFrame, group: str, member: str, k: int = 10,
                     leaders: int = LEADERS) -> DataFrame:
    """The ``k`` pairs of groups with the most members in common: (a, b, shared, rank), a < b.

    Ties go to the smaller a, then b. Pairs that share nobody don't count. Nulls on
    either side are left out, and repeated rows count once.
    """
    rows = materialize(memberships.select(F.col(group).alias("g"), F.col(member).alias("m")).dropna().distinct(),
                       "memberships")
    sizes = materialize(rows.groupBy("g").agg(F.count("*").alias("size")), "group-sizes")
    largest = rows.join(F.broadcast(sizes.orderBy(F.desc("size"), "g").limit(leaders)), "g", "left_semi")
    counted, floor = _best(_meetings(largest, largest), k).agg(F.count("*"), F.min("shared")).first()
    if counted == k and floor >= 2:
        return _best(_pairs_from(rows, sizes, floor), k)
    # The best pairs may share one member only. Each of the first groups by name with
    # a partner is in a pair of its own or an earlier one, so 2k of them are in k pairs at least.
    joining = rows.groupBy("m").count().where("count > 1")
    first = rows.join(joining, "m", "left_semi").select("g").distinct().orderBy("g").limit(2 * k)
    few = _meetings(rows.join(F.broadcast(first), "g", "left_semi"), rows)
    return _best(_pairs_from(rows, sizes, 2).unionByName(few).distinct(), k)


def co_reviewed_pairs_top(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs of businesses that share the most reviewers."""
    return top_shared_pairs(reviews, "business_id", "user_id", k).withColumnsRenamed(
        {"a": "business_a", "b": "business_b"})


def run_co_reviewed_pairs_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten pairs of businesses that share the most reviewers, over all businesses and reviewers."""
    return co_reviewed_pairs_top(tables.reviews(spark, folder), k)


CO_REVIEWED_PAIRS_TOP_SQL = """
WITH r AS (SELECT DISTINCT business_id, user_id FROM reviews WHERE business_id IS NOT NULL AND user_id IS NOT NULL),
pairs AS (
  SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS shared
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id GROUP BY ALL
)
SELECT business_a, business_b, shared,
       CAST(row_number() OVER (ORDER BY shared DESC, business_a, business_b) AS INTEGER) AS rank
FROM pairs ORDER BY rank LIMIT 10
"""
