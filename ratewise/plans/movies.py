"""Movie ratings: current ratings, summaries per movie, user and genre,
leaderboards and catalogue checks.

Ratings arrive roughly in time order with late rows, exact repeats and
re-ratings. "Current" ratings keep one row per (user, item): the greatest
ts, then the greatest rating. That reduction is a ``max_by`` aggregate, so a
popular movie or a busy user is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.joins import attach_details
from ratewise.operators.ranking import top_k
from ratewise.sources import tables

# The documented genre list; anything else in a genre list is unknown.
GENRES = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi",
    "Thriller", "War", "Western",
]

VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


def latest_user_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user_id, item_id): greatest ts, then greatest rating."""
    latest = ratings.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("rating", "ts"), F.struct("ts", "rating")).alias("r"))
    return latest.select("user_id", "item_id", F.col("r.rating").alias("rating"),
                         F.col("r.ts").alias("ts"))


def run_latest_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return latest_user_ratings(tables.ratings(spark, folder))


CURRENT_RATINGS_CTE = """
current AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) = 1
)"""

LATEST_USER_RATINGS_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, item_id, rating, ts FROM current
"""


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per rated movie: raters and mean over current ratings, all rows, and
    title and genres where catalogued (left join on a unique key)."""
    current = latest_user_ratings(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating"))
    rows = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    summary = current.join(rows, "item_id")
    return summary.join(movies.select("item_id", "title", "genres"), "item_id", "left").select(
        "item_id", "n_users", "mean_rating", "n_rows", "title", "genres")


def run_movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return movie_rating_summary(tables.ratings(spark, folder), tables.movies(spark, folder))


MOVIE_RATING_SUMMARY_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
cur AS (SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating
        FROM current GROUP BY item_id),
allr AS (SELECT item_id, count(*) AS n_rows FROM ratings GROUP BY item_id)
SELECT c.item_id, CAST(c.n_users AS BIGINT) AS n_users, c.mean_rating,
       CAST(a.n_rows AS BIGINT) AS n_rows, m.title, m.genres
FROM cur c JOIN allr a USING (item_id) LEFT JOIN movies m USING (item_id)
"""


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre occurring in the catalogue: movies, current ratings and their
    mean. Current ratings are first reduced per movie (count and sum), so the
    genre fan-out multiplies one row per movie, not one per rating."""
    movie_genres = movies.select("item_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
    movie_genres = movie_genres.distinct()
    per_movie = latest_user_ratings(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    joined = movie_genres.join(per_movie, "item_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"))


def run_genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return genre_rating_summary(tables.ratings(spark, folder), tables.movies(spark, folder))


GENRE_RATING_SUMMARY_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
mg AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM movies),
pm AS (SELECT item_id, count(*) AS n, sum(rating) AS s FROM current GROUP BY item_id)
SELECT genre, CAST(count(*) AS BIGINT) AS n_movies,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings,
       sum(s) / sum(n) AS mean_rating
FROM mg LEFT JOIN pm USING (item_id) GROUP BY genre
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_users: int = 1,
                     k: int = 10) -> DataFrame:
    """The k movies with the best mean current rating among those with at
    least ``min_users`` raters; titles attached after ranking (k rows,
    broadcast)."""
    per_item = latest_user_ratings(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating"))
    ranked = top_k(per_item.where(F.col("n_users") >= int(min_users)),
                   [F.col("mean_rating").desc(), F.col("n_users").desc(), F.col("item_id").asc()], k)
    return attach_details(ranked, movies.select("item_id", "title"), "item_id") \
        .select("item_id", "title", "mean_rating", "n_users", "rank")


def run_top_rated_movies(spark: SparkSession, folder: str, min_users: int = 1) -> DataFrame:
    return top_rated_movies(tables.ratings(spark, folder), tables.movies(spark, folder), min_users)


TOP_RATED_MOVIES_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
pi AS (SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating
       FROM current GROUP BY item_id HAVING count(*) >= 1),
r AS (SELECT *, row_number() OVER (ORDER BY mean_rating DESC, n_users DESC, item_id) AS rank
      FROM pi)
SELECT r.item_id, m.title, r.mean_rating, CAST(r.n_users AS BIGINT) AS n_users,
       CAST(r.rank AS INTEGER) AS rank
FROM r LEFT JOIN movies m USING (item_id) WHERE r.rank <= 10
"""


def distinct_users_items(ratings: DataFrame) -> DataFrame:
    """Exact distinct users, distinct movies and rows in one aggregate; the
    distinct keys are deduplicated map-side before the shuffle."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("item_id").alias("n_items"),
                       F.count(F.lit(1)).alias("n_rows"))


def run_distinct_users_items(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_users_items(tables.ratings(spark, folder))


DISTINCT_USERS_ITEMS_SQL = """
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_items,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ratings
"""


def user_rating_profile(ratings: DataFrame) -> DataFrame:
    """Per user: movies with a current rating, their mean, and the first and
    last rating time over all the user's rows."""
    current = latest_user_ratings(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("rating").alias("mean_rating"))
    times = ratings.groupBy("user_id").agg(F.min("ts").alias("first_ts"),
                                           F.max("ts").alias("last_ts"))
    return current.join(times, "user_id").select(
        "user_id", "n_items", "mean_rating", "first_ts", "last_ts")


def run_user_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    return user_rating_profile(tables.ratings(spark, folder))


USER_RATING_PROFILE_SQL = f"""
WITH {CURRENT_RATINGS_CTE},
c AS (SELECT user_id, count(*) AS n_items, avg(rating) AS mean_rating FROM current GROUP BY user_id),
t AS (SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts FROM ratings GROUP BY user_id)
SELECT user_id, CAST(n_items AS BIGINT) AS n_items, mean_rating, first_ts, last_ts
FROM c JOIN t USING (user_id)
"""


# --------------------------------------------------------------------------
# Catalogue and table checks
# --------------------------------------------------------------------------

def validate_movies(movies: DataFrame) -> DataFrame:
    """Movie rows whose title lacks a trailing ' (YYYY)' year, or whose genre
    list holds an empty or undocumented entry."""
    allowed = F.array(*[F.lit(g) for g in GENRES])
    genres = F.split(F.col("genres"), r"\|", -1)
    bad_genre = F.exists(genres, lambda g: (g == "") | ~F.array_contains(allowed, g))
    no_year = ~F.coalesce(F.col("title").rlike(r" \([0-9]{4}\)\z"), F.lit(False))
    problems = F.array_compact(F.array(
        F.when(no_year, F.lit("no_year")),
        F.when(F.coalesce(bad_genre, F.lit(True)), F.lit("unknown_genre"))))
    return movies.select("item_id", F.explode(problems).alias("problem"))


def run_validate_movies(spark: SparkSession, folder: str) -> DataFrame:
    return validate_movies(tables.movies(spark, folder))


VALIDATE_MOVIES_SQL = """
SELECT item_id, 'no_year' AS problem FROM movies
WHERE NOT regexp_matches(title, ' \\([0-9]{4}\\)$')
UNION ALL
SELECT item_id, 'unknown_genre' AS problem FROM movies
WHERE len(list_filter(string_split(genres, '|'), lambda g: g = '' OR g NOT IN (
  'Action', 'Adventure', 'Animation', 'Children''s', 'Comedy', 'Crime', 'Documentary',
  'Drama', 'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi',
  'Thriller', 'War', 'Western'))) > 0
"""


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Four data-quality counts over the ratings table, one row per check.

    Surplus copies are counted per group (group size minus one), so no
    count has to be subtracted across separate jobs."""
    def surplus(cols, name):
        return ratings.groupBy(*cols).agg(F.count(F.lit(1)).alias("c")).agg(
            F.sum(F.col("c") - 1).alias("n_rows")).select(F.lit(name).alias("check"), "n_rows")

    cols = ratings.columns
    bad = ratings.agg(F.count(F.when(~F.col("rating").isin(VALID_RATINGS) | F.col("rating").isNull(),
                                     F.lit(1))).alias("n_rows")) \
        .select(F.lit("bad_rating").alias("check"), "n_rows")
    unknown = ratings.join(movies.select("item_id"), "item_id", "left_anti").agg(
        F.count(F.lit(1)).alias("n_rows")).select(F.lit("unknown_movie").alias("check"), "n_rows")
    out = surplus(cols, "repeat_row").unionByName(surplus(["user_id", "item_id"], "rerated_pair")) \
        .unionByName(bad).unionByName(unknown)
    return out.select("check", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def run_validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return validate_ratings(tables.ratings(spark, folder), tables.movies(spark, folder))


VALIDATE_RATINGS_SQL = """
SELECT 'repeat_row' AS "check",
       CAST((SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'rerated_pair', CAST((SELECT count(*) FROM ratings)
       - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS BIGINT)
UNION ALL
SELECT 'bad_rating', CAST(count(*) AS BIGINT) FROM ratings
WHERE rating IS NULL OR rating NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)
UNION ALL
SELECT 'unknown_movie', CAST(count(*) AS BIGINT) FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)
"""


def validate_item_matrix(matrix: DataFrame, width: int = 100) -> DataFrame:
    """Per item id of the item-user matrix: copies, width, non-zero entries
    and whether the width is the expected one."""
    per_row = matrix.select(
        "item_id", F.size("features").alias("width"),
        F.size(F.filter("features", lambda x: x != 0)).alias("rated"))
    return per_row.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("width").alias("width"),
        F.first("rated").alias("rated")).select(
        "item_id", "copies", F.col("width").cast("int"), F.col("rated").cast("int"),
        (F.col("width") == int(width)).alias("valid"))


def run_validate_item_matrix(spark: SparkSession, folder: str, width: int = 100) -> DataFrame:
    return validate_item_matrix(tables.item_user_matrix(spark, folder), width)


VALIDATE_ITEM_MATRIX_SQL = """
SELECT item_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(first(len(features)) AS INTEGER) AS width,
       CAST(first(len(list_filter(features, lambda x: x <> 0))) AS INTEGER) AS rated,
       first(len(features)) = 100 AS valid
FROM item_user_matrix GROUP BY item_id
"""


def split_item_matrix(matrix: DataFrame, width: int = 100):
    """(valid rows, invalid rows) of the matrix, invalid reported separately."""
    ok = F.size("features") == int(width)
    return matrix.where(ok), matrix.where(~ok)


def duplicate_movie_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more movie ids, with the ids sorted."""
    grouped = movies.groupBy("title").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return grouped.select("title", "item_ids", F.size("item_ids").cast("long").alias("n_ids")) \
        .where(F.col("n_ids") >= 2)


def run_duplicate_movie_titles(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_movie_titles(tables.movies(spark, folder))


DUPLICATE_MOVIE_TITLES_SQL = """
SELECT title, list_sort(list(DISTINCT item_id)) AS item_ids,
       CAST(count(DISTINCT item_id) AS BIGINT) AS n_ids
FROM movies GROUP BY title HAVING count(DISTINCT item_id) >= 2
"""


def movie_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC calendar month of the rating time: current ratings
    (latest per user and movie) and their mean, for spotting rating drift.

    The month comes straight from epoch seconds, so it does not depend on
    the session time zone."""
    day = F.date_from_unix_date(F.floor(F.col("ts") / F.lit(86400)).cast("int"))
    current = latest_user_ratings(ratings).withColumn("month", F.trunc(day, "month"))
    return current.groupBy("item_id", "month").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def run_movie_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return movie_monthly_trend(tables.ratings(spark, folder))


MOVIE_MONTHLY_TREND_SQL = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT item_id,
       CAST(date_trunc('month', CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n_ratings, avg(rating) AS mean_rating
FROM current GROUP BY 1, 2
"""
