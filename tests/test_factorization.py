"""Alternating least squares: closed forms, laws and a brute-force top-k."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.plans import factorization as A
from ratewise.sources import tables
from tests.helpers import assert_same_rows, duck


def test_init_factors(spark, sf001):
    assert_same_rows(A.run_init_factors(spark, sf001).toPandas(), duck(sf001, A.INIT_FACTORS_SQL))


def test_ridge_user_step_closed_form(spark, odd_dir):
    ratings = tables.ratings(spark, odd_dir)
    got = {r.user_id: r.factors for r in A.ridge_user_step(ratings).collect()}
    pdf = ratings.toPandas()
    g = pdf.groupby("user_id").rating.agg(["sum", "count"])
    assert set(got) == set(g.index)
    for u, row in g.iterrows():
        expected = 0.5 * row["sum"] / (1 + 1.25 * row["count"])
        assert np.allclose(got[u], [expected] * 5, rtol=1e-12, atol=1e-12)


def test_ridge_step_matches_numpy(spark):
    # made-up ratings and fixed item factors
    rng = np.random.default_rng(3)
    rows = [(int(u), int(i), float(rng.integers(1, 6))) for u in range(6) for i in range(8)
            if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    y = {i: rng.random(3).tolist() for i in range(8)}
    fixed = spark.createDataFrame(list(y.items()), "id long, factors array<double>")
    got = {r.id: r.factors for r in A.ridge_step(ratings, fixed, "user_id", "item_id", 3, 1.0)
           .collect()}
    for u in {r[0] for r in rows}:
        mine = [(i, r) for uu, i, r in rows if uu == u]
        ys = np.array([y[i] for i, _ in mine])
        rs = np.array([r for _, r in mine])
        x = np.linalg.solve(ys.T @ ys + np.eye(3), ys.T @ rs)
        assert np.allclose(got[u], x, atol=1e-10)


@pytest.fixture(scope="module")
def trained(spark, sf001):
    ratings = tables.ratings(spark, sf001)
    users, items = A.als(ratings)
    return ratings, users, items


def test_predictions_laws(spark, sf001, trained):
    ratings, users, items = trained
    requests = tables.rating_requests(spark, sf001)
    got = A.predict(requests, users, items).toPandas()
    req = requests.toPandas()
    assert sorted(got.request_id) == sorted(req.request_id)
    rp = ratings.toPandas()
    known = got.user_id.isin(rp.user_id) & got.item_id.isin(rp.item_id)
    assert got[known].prediction.notna().all() and np.isfinite(got[known].prediction).all()
    assert got[~known].prediction.isna().all()
    err = A.training_error(ratings, users, items).first()
    assert err.mse < err.mse_mean


def test_als_objective_decreases(spark, sf001):
    ratings = tables.ratings(spark, sf001)
    prev = None
    for rounds in (1, 3):
        users, items = A.als(ratings, rounds=rounds)
        mse = A.training_error(ratings, users, items).first().mse
        assert prev is None or mse <= prev + 1e-9
        prev = mse


def test_no_candidates_give_no_recommendations(spark, sf001, trained):
    ratings, users, items = trained
    none = tables.movies(spark, sf001).select("item_id").limit(0)
    assert A.recommend(ratings, users, items, none).count() == 0


@pytest.mark.parametrize("block_users,block_items", [(17, 23), (A.BLOCK_USERS, A.BLOCK_ITEMS)])
def test_recommend_brute_force(spark, sf001, trained, block_users, block_items):
    ratings, users, items = trained
    movies = tables.movies(spark, sf001)
    got = A.recommend(ratings, users, items, movies.select("item_id"), 10,
                      block_users=block_users, block_items=block_items).toPandas()
    U = {r.id: np.array(r.factors) for r in users.collect()}
    Y = {r.id: np.array(r.factors) for r in items.collect()}
    catalogued = set(movies.toPandas().item_id) & set(Y)
    rated = ratings.toPandas().groupby("user_id").item_id.apply(set).to_dict()
    for u, x in U.items():
        cands = sorted(catalogued - rated.get(u, set()))
        scores = sorted(((-float(x @ Y[i]), i) for i in cands))[:10]
        mine = got[got.user_id == u].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(scores) + 1))
        assert list(mine.item_id) == [i for _, i in scores]
        assert np.allclose(mine.score, [-s for s, _ in scores], atol=1e-9)


def test_best_of_long_rows():
    s = np.random.default_rng(4).integers(0, 900, (7, 5000)).astype(float)  # many ties
    s[0, :4990] = -np.inf  # fewer candidates than asked for, and none among the first
    s[1, :A.FIRST_ITEMS] = -np.inf
    rows, cols, scores = A.best_of(s, 12)
    for i, row in enumerate(s):
        wanted = np.flatnonzero((row >= np.sort(row)[-12]) & np.isfinite(row))
        assert sorted(cols[rows == i]) == list(wanted)
    assert (scores == s[rows, cols]).all()


def test_holdout_report_scores_saved_factors(spark, sf0001, scratch_dir):
    ratings = tables.ratings(spark, sf0001)
    got = {(r.model, r.part): r for r in A.rating_holdout_report(ratings, scratch_dir + "/f").collect()}
    assert len(got) == 6
    pdf = ratings.toPandas()
    train, test = pdf[pdf.ts < 1_609_459_200], pdf[pdf.ts >= 1_609_459_200]
    test = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    for part, rows in (("train", train), ("test", test)):
        error = ((rows.rating - train.rating.mean()) ** 2).mean() ** 0.5
        assert got["global_mean", part].n_rows == len(rows)
        assert abs(got["global_mean", part].rmse - error) < 1e-9
    assert got["factors", "train"].rmse < got["global_mean", "train"].rmse
    # the saved tables score requests without training again
    requests = tables.rating_requests(spark, sf0001)
    assert A.score_requests(requests, scratch_dir + "/f").count() == requests.count()
    # nothing to learn from: six rows without errors
    none = A.rating_holdout_report(ratings, scratch_dir + "/none", cutoff=0).collect()
    assert len(none) == 6 and all(r.n_rows == 0 and r.rmse is None for r in none)
