"""Folding new ratings into a saved model, against numpy."""

from __future__ import annotations

import numpy as np

from ratewise.plans.factorization import saved_factors, train_factors
from ratewise.plans.model_updates import CUTOFF, fold_in
from ratewise.sources import tables


def test_only_active_users_change(spark, sf0001, scratch_dir):
    ratings = tables.ratings(spark, sf0001)
    # A user nobody has seen before, and one whose movies are all unknown.
    extra = spark.createDataFrame([(-1, None, 5.0, CUTOFF), (-2, -7, 4.0, CUTOFF)], ratings.schema)
    known_item = ratings.where(f"ts < {CUTOFF}").first()["item_id"]
    ratings = ratings.unionByName(extra.fillna({"item_id": known_item}))
    train_factors(ratings.where(f"ts < {CUTOFF}"), scratch_dir + "/model", rounds=3)
    got = {r.user_id: r for r in fold_in(ratings, scratch_dir + "/model", scratch_dir + "/new").collect()}

    before, after = ([{r.id: np.array(r.factors) for r in side.collect()} for side in saved_factors(spark, scratch_dir + name)]
                     for name in ("/model", "/new"))
    assert before[1].keys() == after[1].keys() and all((before[1][i] == after[1][i]).all() for i in before[1])
    rows = ratings.toPandas()
    active = set(rows[rows.ts >= CUTOFF].user_id)
    assert -1 in got and not got[-1].known and got[-1].loss_before is None and -2 not in got and -2 not in after[0]
    for user, vector in before[0].items():
        if user not in active:
            assert (after[0][user] == vector).all()
    taken = rows[rows.user_id.isin(active) & rows.item_id.isin(before[1].keys())]
    assert set(taken.user_id) == set(got)
    for user, mine in taken.groupby("user_id"):
        y, r = np.array([before[1][i] for i in mine.item_id]), mine.rating.to_numpy()
        loss = lambda x: ((r - y @ x) ** 2).sum() + x @ x
        best = np.linalg.solve(y.T @ y + np.eye(y.shape[1]), y.T @ r)
        assert got[user].n_rows == len(mine) and np.allclose(after[0][user], best, atol=1e-7)
        assert np.isclose(got[user].loss_after, loss(best), atol=1e-7)
        assert got[user].loss_after <= (r ** 2).sum() + 1e-9
        if got[user].known:
            assert np.isclose(got[user].loss_before, loss(before[0][user]), atol=1e-7)
            assert got[user].loss_after <= got[user].loss_before + 1e-9


def test_nothing_new_changes_nothing(spark, sf0001, scratch_dir):
    ratings = tables.ratings(spark, sf0001)
    train_factors(ratings, scratch_dir + "/model", rounds=1)
    assert fold_in(ratings, scratch_dir + "/model", scratch_dir + "/same", cutoff=2 ** 40).count() == 0
    for old, new in zip(saved_factors(spark, scratch_dir + "/model"), saved_factors(spark, scratch_dir + "/same")):
        assert sorted(map(tuple, old.collect())) == sorted(map(tuple, new.collect()))
