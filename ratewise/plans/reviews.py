"""Review analytics: address search, rankings, joins and cogroups of
businesses with their reviews.

Inputs are the keyed-by-load tables ``businesses`` (business_id,
full_address, categories, seq) and ``reviews`` (review_id, user_id,
business_id, stars, seq). Both are dirty: businesses appear twice or in
several versions, reviews are replayed or edited, and one business can hold
a large share of all reviews. Every job below aggregates before it joins,
so the hot business is reduced map-side to one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.expressions import double_text, not_whole_match
from ratewise.operators.aggregates import bag, count_by, floor_mean, mean_by
from ratewise.operators.filters import filter_contains, filter_matches, filter_not_matches
from ratewise.operators.joins import broadcast_join
from ratewise.operators.keyed import latest_per_key
from ratewise.operators.ranking import full_rank, order_spec, ranks_around, top_k, top_k_per_group
from ratewise.session import materialize
from ratewise.sources import tables

BUSINESS_COLS = ["business_id", "full_address", "categories"]
REVIEW_COLS = ["review_id", "user_id", "business_id", "stars"]
DEFAULT_REGION = ".*CA.*"

# Reviews folded exactly from both ends of the possible start range; see
# pairwise_scores.
PAIRWISE_TAIL = 128


# --------------------------------------------------------------------------
# Address search
# --------------------------------------------------------------------------

def search_address(businesses: DataFrame, text: str) -> DataFrame:
    """Businesses whose address contains ``text`` (literal, case-sensitive),
    duplicates kept. A street name matches as well as a city."""
    return filter_contains(businesses, "full_address", text).select("business_id", "full_address")


def run_search_address(spark: SparkSession, folder: str, text: str = "Stanford") -> DataFrame:
    return search_address(tables.businesses(spark, folder), text)


SEARCH_ADDRESS_SQL = """
SELECT business_id, full_address FROM businesses
WHERE contains(full_address, 'Stanford')
"""


# --------------------------------------------------------------------------
# Ranked reports over the typed tables
# --------------------------------------------------------------------------

def _region_rows(reviews: DataFrame, businesses: DataFrame, regex: str) -> DataFrame:
    means = mean_by(reviews, "business_id", "stars", "avg_stars")
    region = filter_matches(businesses, "full_address", regex).select(*BUSINESS_COLS)
    # The join shuffles both sides on business_id; the distinct groups on a
    # superset of that key, so it reuses the join's partitioning.
    return region.join(means, "business_id").select(*BUSINESS_COLS, "avg_stars").distinct()


def top_rated_in_region(reviews: DataFrame, businesses: DataFrame,
                        regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    """The k best distinct business rows by mean stars among businesses whose
    whole address matches ``regex``; filter, average, join and deduplicate
    first, then rank."""
    rows = _region_rows(reviews, businesses, regex)
    order = order_spec(desc=["avg_stars"], asc=BUSINESS_COLS)
    return top_k(rows, order, k)


def run_top_rated_in_region(spark: SparkSession, folder: str,
                            regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    return top_rated_in_region(tables.reviews(spark, folder), tables.businesses(spark, folder),
                               regex, k)


TOP_RATED_IN_REGION_SQL = """
WITH means AS (
  SELECT business_id, avg(stars) AS avg_stars FROM reviews
  WHERE business_id IS NOT NULL GROUP BY business_id
), rows AS (
  SELECT DISTINCT b.business_id, b.full_address, b.categories, m.avg_stars
  FROM businesses b JOIN means m ON b.business_id = m.business_id
  WHERE regexp_full_match(b.full_address, '.*CA.*')
)
SELECT business_id, full_address, categories, avg_stars,
       CAST(row_number() OVER (ORDER BY avg_stars DESC NULLS LAST, business_id ASC NULLS LAST,
            full_address ASC NULLS LAST, categories ASC NULLS LAST) AS INTEGER) AS rank
FROM rows
ORDER BY avg_stars DESC NULLS LAST, business_id ASC NULLS LAST,
         full_address ASC NULLS LAST, categories ASC NULLS LAST
LIMIT 10
"""


def top_rated_report_lines(reviews: DataFrame, businesses: DataFrame,
                           regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    """The region top-k rendered as tab-separated report lines: business_id,
    address, categories and mean, nulls as empty text."""
    top = top_rated_in_region(reviews, businesses, regex, k)
    fields = [F.coalesce(F.col(c), F.lit("")) for c in BUSINESS_COLS]
    fields.append(F.coalesce(double_text("avg_stars"), F.lit("")))
    return top.select("rank", F.concat_ws("\t", *fields).alias("line"))


def run_top_rated_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return top_rated_report_lines(tables.reviews(spark, folder), tables.businesses(spark, folder))


def _ranked_means(reviews: DataFrame, k: int) -> DataFrame:
    means = mean_by(reviews, "business_id", "stars", "avg_stars")
    return top_k(means, order_spec(desc=["avg_stars"], asc=["business_id"]), k)


def top_rated_details(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """Rank the k best businesses by mean stars first, then attach every
    version of their address and categories (rows kept once). A ranked
    business without a business row drops out."""
    ranked = _ranked_means(reviews, k)
    joined = businesses.select(*BUSINESS_COLS).join(ranked, "business_id")
    return joined.select(*BUSINESS_COLS, "avg_stars", "rank").distinct()


def top_rated_details_broadcast(reviews: DataFrame, businesses: DataFrame,
                                k: int = 10) -> DataFrame:
    """Same rows as :func:`top_rated_details`; the ranked side (k rows, a
    proven bound) is broadcast, so the business table is never shuffled for
    the join."""
    ranked = _ranked_means(reviews, k)
    joined = broadcast_join(businesses.select(*BUSINESS_COLS), ranked, "business_id",
                            known_rows=k)
    return joined.select(*BUSINESS_COLS, "avg_stars", "rank").distinct()


def run_top_rated_details(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_details(tables.reviews(spark, folder), tables.businesses(spark, folder), k)


def run_top_rated_details_broadcast(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_details_broadcast(tables.reviews(spark, folder),
                                       tables.businesses(spark, folder), k)


TOP_RATED_DETAILS_SQL = """
WITH means AS (
  SELECT business_id, avg(stars) AS avg_stars FROM reviews
  WHERE business_id IS NOT NULL GROUP BY business_id
), ranked AS (
  SELECT business_id, avg_stars,
         CAST(row_number() OVER (ORDER BY avg_stars DESC NULLS LAST, business_id) AS INTEGER) AS rank
  FROM means ORDER BY avg_stars DESC NULLS LAST, business_id LIMIT 10
)
SELECT DISTINCT b.business_id, b.full_address, b.categories, r.avg_stars, r.rank
FROM ranked r JOIN businesses b ON b.business_id = r.business_id
"""


def _outside_counts(reviews: DataFrame) -> DataFrame:
    return count_by(reviews, "business_id", "stars", "n_reviews")


def most_reviewed_outside(reviews: DataFrame, businesses: DataFrame,
                          regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    """The k most-reviewed distinct business rows whose whole address does
    not match ``regex`` (null addresses never qualify)."""
    outside = filter_not_matches(businesses, "full_address", regex).select(*BUSINESS_COLS)
    rows = outside.join(_outside_counts(reviews), "business_id").select(
        *BUSINESS_COLS, "n_reviews").distinct()
    return top_k(rows, order_spec(desc=["n_reviews"], asc=BUSINESS_COLS), k)


def most_reviewed_outside_cogroup(reviews: DataFrame, businesses: DataFrame,
                                  regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    """Same rows as :func:`most_reviewed_outside`, formed as a cogroup: each
    side is grouped per business (business rows into a bag, reviews into
    their non-null star count), keys present on both sides are kept, and the
    business bag is flattened back to rows.

    The review group is reduced to the count it contributes, so the hot
    business never materialises as one bag of reviews.
    """
    outside = businesses.where(not_whole_match("full_address", regex))
    biz_groups = outside.groupBy("business_id").agg(
        F.collect_list(F.struct(*BUSINESS_COLS)).alias("rows"))
    grouped = biz_groups.join(_outside_counts(reviews), "business_id")
    flat = grouped.select(F.inline("rows"), "n_reviews").select(
        *BUSINESS_COLS, "n_reviews").distinct()
    return top_k(flat, order_spec(desc=["n_reviews"], asc=BUSINESS_COLS), k)


def run_most_reviewed_outside(spark: SparkSession, folder: str,
                              regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    return most_reviewed_outside(tables.reviews(spark, folder), tables.businesses(spark, folder),
                                 regex, k)


def run_most_reviewed_outside_cogroup(spark: SparkSession, folder: str,
                                      regex: str = DEFAULT_REGION, k: int = 10) -> DataFrame:
    return most_reviewed_outside_cogroup(tables.reviews(spark, folder),
                                         tables.businesses(spark, folder), regex, k)


MOST_REVIEWED_OUTSIDE_SQL = """
WITH counts AS (
  SELECT business_id, count(stars) AS n_reviews FROM reviews
  WHERE business_id IS NOT NULL GROUP BY business_id
), rows AS (
  SELECT DISTINCT b.business_id, b.full_address, b.categories, c.n_reviews
  FROM businesses b JOIN counts c ON b.business_id = c.business_id
  WHERE b.full_address IS NOT NULL AND NOT regexp_full_match(b.full_address, '.*CA.*')
)
SELECT business_id, full_address, categories, CAST(n_reviews AS BIGINT) AS n_reviews,
       CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id ASC NULLS LAST,
            full_address ASC NULLS LAST, categories ASC NULLS LAST) AS INTEGER) AS rank
FROM rows
ORDER BY n_reviews DESC, business_id ASC NULLS LAST, full_address ASC NULLS LAST,
         categories ASC NULLS LAST
LIMIT 10
"""


def top_rated_pairwise(reviews: DataFrame, k: int = 10, tail: int = PAIRWISE_TAIL) -> DataFrame:
    """The k businesses with the greatest pairwise-folded rating, floored.

    Per business the stars x1..xn in ascending seq order are folded as
    ``s = x1; s = (s + x) / 2`` and the result floored; later reviews weigh
    more. See :func:`pairwise_scores` for how the fold scales.
    """
    scores = pairwise_scores(reviews, tail)
    scored = scores.select("business_id", F.floor("score").cast("double").alias("avg_stars"))
    return top_k(scored, order_spec(desc=["avg_stars"], asc=["business_id"]), k)


def pairwise_tails(rows: DataFrame, n: int) -> DataFrame:
    """(business_id, xs): each business's last ``n`` (seq, stars) in seq
    order. The per-business limit runs before the shuffle."""
    last = top_k_per_group(rows, ["business_id"], [F.col("seq").desc()], n, "_pos")
    return last.groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "stars"))).alias("xs"))


def pairwise_scores(reviews: DataFrame, tail: int = PAIRWISE_TAIL) -> DataFrame:
    """Exact pairwise fold per business without one task per hot business.

    ``s -> fl(s + x) / 2`` is monotone in ``s`` and keeps ``s`` between the
    smallest and largest value in the table, so a business's score equals
    the fold of its last ``tail`` values started from some state in that
    range. Folding the tail from both ends of the range brackets the
    answer; when the two results are the same double, that double is the
    exact score. The tail is a per-business top-k by seq, which Spark limits
    per partition before the shuffle, so a hot business ships at most
    ``tail + 1`` rows from any partition. A business with at most ``tail``
    rows is folded exactly from its first value; one whose bracket does not
    close (not seen in practice) is folded over all its rows in order.
    """
    rows = reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull()) \
        .select("business_id", "seq", "stars")
    bounds = rows.agg(F.min("stars").alias("lo"), F.max("stars").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return reviews.sparkSession.createDataFrame([], "business_id string, score double")
    lo, hi = F.lit(float(bounds["lo"])), F.lit(float(bounds["hi"]))
    tails = pairwise_tails(rows, tail + 1)

    def fold_from(start, xs):
        return F.aggregate(xs, start, lambda s, x: (s + x["stars"]) / F.lit(2.0))

    xs = F.col("xs")
    whole = F.size(xs) <= tail
    exact = fold_from(xs[0]["stars"], F.slice(xs, 2, tail))
    recent = F.slice(xs, 2, tail)
    from_lo, from_hi = fold_from(lo, recent), fold_from(hi, recent)
    # one small row per business, cached for the check and the result
    decided = tails.select(
        "business_id",
        F.when(whole, exact).when(from_lo == from_hi, from_lo).alias("score")).persist()
    open_ids = decided.where(F.col("score").isNull()).select("business_id")
    if open_ids.limit(1).count() == 0:
        return decided
    full = rows.join(open_ids, "business_id", "left_semi").groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "stars"))).alias("xs"))
    full_scores = full.select(
        "business_id",
        fold_from(F.col("xs")[0]["stars"], F.slice(F.col("xs"), 2, F.size("xs"))).alias("score"))
    return decided.where(F.col("score").isNotNull()).unionByName(full_scores)


def run_top_rated_pairwise(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_pairwise(tables.reviews(spark, folder), k)


TOP_RATED_PAIRWISE_SQL = """
WITH folded AS (
  SELECT business_id,
         list_reduce(list(stars ORDER BY seq), lambda acc, x: (acc + x) / 2) AS score
  FROM reviews WHERE business_id IS NOT NULL AND stars IS NOT NULL
  GROUP BY business_id
)
SELECT business_id, CAST(floor(score) AS DOUBLE) AS avg_stars,
       CAST(row_number() OVER (ORDER BY floor(score) DESC, business_id) AS INTEGER) AS rank
FROM folded ORDER BY floor(score) DESC, business_id LIMIT 10
"""


# --------------------------------------------------------------------------
# Profiles, leaderboards and joins
# --------------------------------------------------------------------------

def business_rating_profile(reviews: DataFrame) -> DataFrame:
    """Per business: rows, rated rows, true and whole-star means, distinct
    reviewers and the count of each star value."""
    stars = F.col("stars")
    per_star = [F.count(F.when(stars == float(v), F.lit(1))).alias(f"n_{v}") for v in range(1, 6)]
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(stars).alias("n_reviews"),
        F.avg(stars).alias("mean_stars"),
        floor_mean("stars").alias("floor_mean"),
        F.countDistinct("user_id").alias("n_reviewers"),
        *per_star,
    )


def run_business_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    return business_rating_profile(tables.reviews(spark, folder))


BUSINESS_RATING_PROFILE_SQL = """
SELECT business_id,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(stars) AS BIGINT) AS n_reviews,
       avg(stars) AS mean_stars,
       CASE WHEN count(stars) = 0 THEN NULL
            ELSE CAST(CAST(sum(floor(stars)) AS BIGINT) // count(stars) AS DOUBLE) END AS floor_mean,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_reviewers,
       CAST(count(*) FILTER (WHERE stars = 1.0) AS BIGINT) AS n_1,
       CAST(count(*) FILTER (WHERE stars = 2.0) AS BIGINT) AS n_2,
       CAST(count(*) FILTER (WHERE stars = 3.0) AS BIGINT) AS n_3,
       CAST(count(*) FILTER (WHERE stars = 4.0) AS BIGINT) AS n_4,
       CAST(count(*) FILTER (WHERE stars = 5.0) AS BIGINT) AS n_5
FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
"""


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct businesses and mean stars."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"))


def run_reviewer_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reviewer_profile(tables.reviews(spark, folder))


REVIEWER_PROFILE_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses,
       avg(stars) AS mean_stars
FROM reviews GROUP BY user_id
"""


def _business_means(reviews: DataFrame) -> DataFrame:
    rated = reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    return rated.groupBy("business_id").agg(
        F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("n_reviews"))


def rating_leaderboard(reviews: DataFrame) -> DataFrame:
    """Every rated business in one global order (mean desc, count desc, id),
    with a gap-free 1..N rank computed by a distributed sort."""
    means = _business_means(reviews)
    order = [F.col("avg_stars").desc(), F.col("n_reviews").desc(), F.col("business_id").asc()]
    return full_rank(means, order).select("business_id", "avg_stars", "n_reviews", "rank")


def run_rating_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return rating_leaderboard(tables.reviews(spark, folder))


RATING_LEADERBOARD_SQL = """
WITH m AS (
  SELECT business_id, avg(stars) AS avg_stars, count(*) AS n_reviews FROM reviews
  WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY business_id
)
SELECT business_id, avg_stars, CAST(n_reviews AS BIGINT) AS n_reviews,
       CAST(row_number() OVER (ORDER BY avg_stars DESC, n_reviews DESC, business_id) AS BIGINT) AS rank
FROM m
"""


def business_standing(reviews: DataFrame, business_id: str, n: int = 5) -> DataFrame:
    """Where one business stands in the order of :func:`rating_leaderboard`, with the
    ``n`` businesses just above it and the ``n`` just below.

    Only the neighbours are sorted. An unknown or unrated business gives no rows.
    """
    means = materialize(_business_means(reviews), "business-means")
    here = means.where(F.col("business_id") == F.lit(business_id)).first()
    columns = ["rank", "business_id", "avg_stars", "n_reviews", "n_ranked"]
    if here is None:
        return means.limit(0).select(F.lit(0).cast("long").alias("rank"), "business_id", "avg_stars", "n_reviews",
                                     F.lit(0).cast("long").alias("n_ranked"))
    near = ranks_around(means, [("avg_stars", True), ("n_reviews", True), ("business_id", False)], here, n)
    return near.withColumn("n_ranked", F.lit(means.count()).cast("long")).select(*columns)


def run_business_standing(spark: SparkSession, folder: str, business_id: str | None = None, n: int = 5) -> DataFrame:
    """Where a business (the most-reviewed one by default) stands among all rated businesses, with its neighbours."""
    reviews = tables.reviews(spark, folder)
    busiest = busiest_business(reviews).first() if business_id is None else None
    return business_standing(reviews, busiest["business_id"] if busiest else business_id or "", n)


BUSINESS_STANDING_SQL = f"""
WITH ranked AS ({RATING_LEADERBOARD_SQL}),
here AS (
  SELECT rank FROM ranked WHERE business_id = (
    SELECT business_id FROM reviews WHERE business_id IS NOT NULL
    GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1)
)
SELECT r.rank, business_id, avg_stars, n_reviews, (SELECT count(*) FROM ranked) AS n_ranked
FROM ranked r, here WHERE abs(r.rank - here.rank) <= 5
"""


def current_business_rows(businesses: DataFrame) -> DataFrame:
    """One row per business_id: the version with the greatest seq."""
    from ratewise.operators.keyed import latest_per_key
    return latest_per_key(businesses, ["business_id"], "seq")


def reviews_with_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every review (nulls, replays and edits kept) with the current address
    and categories of its business; unknown businesses give nulls.

    The current business table has one row per id, so the left join never
    multiplies reviews. Adaptive execution splits the hot business's
    partition on the review side (skew join)."""
    current = current_business_rows(businesses).select(*BUSINESS_COLS)
    return reviews.join(current, "business_id", "left").select(
        "review_id", "user_id", "business_id", "stars", "seq", "full_address", "categories")


def run_reviews_with_business(spark: SparkSession, folder: str) -> DataFrame:
    return reviews_with_business(tables.reviews(spark, folder), tables.businesses(spark, folder))


REVIEWS_WITH_BUSINESS_SQL = """
WITH cur AS (
  SELECT business_id, full_address, categories FROM businesses
  WHERE business_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
)
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.seq, c.full_address, c.categories
FROM reviews r LEFT JOIN cur c ON r.business_id = c.business_id
"""


def co_reviewed_businesses(reviews: DataFrame, business_id: str, k: int = 10) -> DataFrame:
    """The k other businesses sharing the most distinct reviewers with
    ``business_id``. The probe's reviewers are a semi-join side (shuffled,
    or broadcast when adaptive execution measures them small); pairs are
    deduplicated before counting, so no bag of reviewers is built."""
    pairs = reviews.where(F.col("business_id").isNotNull()).select("business_id", "user_id")
    probe_users = pairs.where(F.col("business_id") == F.lit(business_id)).select("user_id")
    shared = (pairs.where(F.col("business_id") != F.lit(business_id))
              .join(probe_users.distinct(), "user_id", "left_semi")
              .groupBy("business_id").agg(F.countDistinct("user_id").alias("shared")))
    return top_k(shared.where(F.col("shared") > 0),
                 [F.col("shared").desc(), F.col("business_id").asc()], k)


def busiest_business(reviews: DataFrame) -> DataFrame:
    """The most-reviewed business id (ties to the smallest id), as a one-row frame."""
    counts = reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").count()
    return counts.orderBy(F.col("count").desc(), F.col("business_id")).limit(1)


def run_co_reviewed_businesses(spark: SparkSession, folder: str,
                               business_id: str | None = None, k: int = 10) -> DataFrame:
    """Probe defaults to the most-reviewed business (the hardest case)."""
    reviews = tables.reviews(spark, folder)
    if business_id is None:
        first = busiest_business(reviews).first()
        if first is None:
            return co_reviewed_businesses(reviews, "", k)
        business_id = first["business_id"]
    return co_reviewed_businesses(reviews, business_id, k)


CO_REVIEWED_BUSINESSES_SQL = """
WITH probe AS (
  SELECT business_id FROM reviews WHERE business_id IS NOT NULL
  GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1
), users AS (
  SELECT DISTINCT user_id FROM reviews WHERE business_id = (SELECT business_id FROM probe)
), shared AS (
  SELECT r.business_id, count(DISTINCT r.user_id) AS shared
  FROM reviews r JOIN users u ON r.user_id = u.user_id
  WHERE r.business_id IS NOT NULL AND r.business_id <> (SELECT business_id FROM probe)
  GROUP BY r.business_id
)
SELECT business_id, CAST(shared AS BIGINT) AS shared,
       CAST(row_number() OVER (ORDER BY shared DESC, business_id) AS INTEGER) AS rank
FROM shared ORDER BY shared DESC, business_id LIMIT 10
"""


def top_rated_by_state(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """For every state or region found in the addresses, its k businesses with the
    best mean rating.

    The state is the first word after an address's last comma, in upper case.
    Reviews are averaged before the join, and each partition passes on at most k
    businesses of a state, so a large state doesn't burden one task.
    """
    address = F.col("full_address")
    state = F.upper(F.regexp_extract(F.substring_index(address, ",", -1), r"^\s*(\S*)", 1))
    current = latest_per_key(businesses, ["business_id"], "seq").where(
        address.contains(",")).withColumn("state", state).where(F.col("state") != "")
    means = reviews.where(F.col("stars").isNotNull()).groupBy("business_id").agg(
        F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("n_reviews"))
    best = top_k_per_group(current.join(means, "business_id"), ["state"], [
        F.col("avg_stars").desc(), F.col("n_reviews").desc(), F.col("business_id").asc()], k)
    return best.select("state", "rank", *BUSINESS_COLS, "avg_stars", "n_reviews")


def run_top_rated_by_state(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return top_rated_by_state(tables.reviews(spark, folder), tables.businesses(spark, folder), k)


TOP_RATED_BY_STATE_SQL = r"""
WITH latest AS (
  SELECT * FROM businesses WHERE business_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) = 1
), placed AS (
  SELECT *, upper(regexp_extract(full_address, ',\s*([^\s,]*)[^,]*$', 1)) AS state FROM latest
), means AS (
  SELECT business_id, avg(stars) AS avg_stars, count(stars) AS n_reviews FROM reviews
  WHERE stars IS NOT NULL GROUP BY business_id
)
SELECT state, CAST(row_number() OVER w AS INTEGER) AS rank, business_id, full_address, categories,
       avg_stars, n_reviews
FROM placed JOIN means USING (business_id) WHERE state <> ''
WINDOW w AS (PARTITION BY state ORDER BY avg_stars DESC, n_reviews DESC, business_id)
QUALIFY rank <= 10
"""


def dangling_review_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids named by reviews with no business row, with their review
    counts; null ids are counted together in one row."""
    counts = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    known = businesses.select("business_id").where(F.col("business_id").isNotNull())
    missing = counts.where(F.col("business_id").isNotNull()).join(known, "business_id", "left_anti")
    return missing.unionByName(counts.where(F.col("business_id").isNull()))


def run_dangling_review_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return dangling_review_businesses(tables.reviews(spark, folder),
                                      tables.businesses(spark, folder))


DANGLING_REVIEW_BUSINESSES_SQL = """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_reviews FROM reviews r
WHERE business_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)
GROUP BY business_id
"""


# --------------------------------------------------------------------------
# Cogroups: bags of business rows and review rows per key
# --------------------------------------------------------------------------

def _groups(businesses: DataFrame, reviews: DataFrame, keys: DataFrame | None) -> DataFrame:
    biz = businesses.where(F.col("business_id").isNotNull()).select(*BUSINESS_COLS)
    rev = reviews.where(F.col("business_id").isNotNull()).select(*REVIEW_COLS)
    if keys is not None:
        biz = biz.join(F.broadcast(keys), "business_id", "left_semi")
        rev = rev.join(F.broadcast(keys), "business_id", "left_semi")
    b = biz.groupBy("business_id").agg(bag(BUSINESS_COLS).alias("businesses"))
    r = rev.groupBy("business_id").agg(bag(REVIEW_COLS).alias("reviews"))
    return b.join(r, "business_id").select("business_id", "businesses", "reviews")


def business_review_groups(businesses: DataFrame, reviews: DataFrame, n: int = 5) -> DataFrame:
    """For the ``n`` smallest business ids present on both sides, the bag of
    their business rows and the bag of their review rows.

    The ``n`` keys are found with two distinct-key scans and a bounded
    top-n, then broadcast (n rows) to cut both tables down before grouping.
    """
    b_keys = businesses.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    r_keys = reviews.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    keys = b_keys.join(r_keys, "business_id").orderBy("business_id").limit(int(n))
    return _groups(businesses, reviews, keys)


def all_business_review_groups(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """For every business id on both sides, both bags. The bag of the
    hottest business is, by definition of the result, one row."""
    return _groups(businesses, reviews, None)


def run_business_review_groups(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return business_review_groups(tables.businesses(spark, folder),
                                  tables.reviews(spark, folder), n)


def run_all_business_review_groups(spark: SparkSession, folder: str) -> DataFrame:
    return all_business_review_groups(tables.businesses(spark, folder),
                                      tables.reviews(spark, folder))


def bags_as_json(groups: DataFrame) -> DataFrame:
    """Render the bags as JSON text, for text output."""
    return groups.select("business_id", F.to_json("businesses").alias("businesses"),
                         F.to_json("reviews").alias("reviews"))
