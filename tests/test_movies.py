"""Movie rating summaries and catalogue checks against DuckDB SQL."""

from __future__ import annotations

import pandas as pd
import pytest

from ratewise.plans import movies as M
from ratewise.sources import tables
from tests.helpers import assert_same_rows, duck

CASES = [
    ("latest_user_ratings", M.run_latest_user_ratings, M.LATEST_USER_RATINGS_SQL),
    ("movie_rating_summary", M.run_movie_rating_summary, M.MOVIE_RATING_SUMMARY_SQL),
    ("genre_rating_summary", M.run_genre_rating_summary, M.GENRE_RATING_SUMMARY_SQL),
    ("top_rated_movies", M.run_top_rated_movies, M.TOP_RATED_MOVIES_SQL),
    ("distinct_users_items", M.run_distinct_users_items, M.DISTINCT_USERS_ITEMS_SQL),
    ("user_rating_profile", M.run_user_rating_profile, M.USER_RATING_PROFILE_SQL),
    ("validate_movies", M.run_validate_movies, M.VALIDATE_MOVIES_SQL),
    ("validate_ratings", M.run_validate_ratings, M.VALIDATE_RATINGS_SQL),
    ("validate_item_matrix", M.run_validate_item_matrix, M.VALIDATE_ITEM_MATRIX_SQL),
    ("duplicate_movie_titles", M.run_duplicate_movie_titles, M.DUPLICATE_MOVIE_TITLES_SQL),
    ("movie_monthly_trend", M.run_movie_monthly_trend, M.MOVIE_MONTHLY_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    expected = duck(folder, sql)
    if "month" in expected.columns:
        expected["month"] = pd.to_datetime(expected["month"]).dt.date
    assert_same_rows(job(spark, folder).toPandas(), expected)


def test_validate_movies_fixture(spark):
    # made-up catalogue rows
    df = spark.createDataFrame([
        (1, "Fine (1990)", "Drama|Comedy"), (2, "No Year", "Drama"),
        (3, "Bad Genre (2000)", "Drama|Dramma"), (4, "Trailing (2001)", "Drama|"),
        (5, "Both", "Western|"), (6, "Space Year ( 1999)", "Children's")],
        "item_id long, title string, genres string")
    got = sorted(tuple(r) for r in M.validate_movies(df).collect())
    assert got == [(2, "no_year"), (3, "unknown_genre"), (4, "unknown_genre"),
                   (5, "no_year"), (5, "unknown_genre"), (6, "no_year")]


def test_invalid_matrix_rows_reported_separately(spark, sf001):
    valid, invalid = M.split_item_matrix(tables.item_user_matrix(spark, sf001))
    assert invalid.count() > 0
    assert valid.where("size(features) <> 100").count() == 0
