"""Penalties of the rating model, and the choice between them, against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.plans import als_blocks, factorization, model_tuning
from ratewise.plans.factorization import als, als_models, model_errors, saved_factors, start_factors
from ratewise.session import materialize
from ratewise.sources import tables


@pytest.mark.parametrize("block_ratings", [500_000, 60])
def test_penalty_for_each_rating(spark, sf0001, monkeypatch, block_ratings):
    monkeypatch.setattr(als_blocks, "BLOCK_RATINGS", block_ratings)  # 60: busy users and movies are split
    ratings = tables.ratings(spark, sf0001)
    rows = ratings.toPandas()
    items = {r.id: np.array(r.factors) for r in start_factors(ratings, "item", init="hash").collect()}

    def solved(key, other, fixed):
        out = {}
        for one, mine in rows.groupby(key):
            y = np.array([fixed[i] for i in mine[other]])
            out[one] = np.linalg.solve(y.T @ y + 0.3 * len(mine) * np.eye(5), y.T @ mine.rating.to_numpy())
        return out

    for _ in range(2):
        users = solved("user_id", "item_id", items)
        items = solved("item_id", "user_id", users)
    for got, wanted in zip(als(ratings, reg=0.3, rounds=2, per_rating=True), (users, items)):
        got = {r.id: r.factors for r in got.collect()}
        assert got.keys() == wanted.keys()
        assert all(np.allclose(got[i], wanted[i], atol=1e-7) for i in wanted)


def test_choice_of_a_penalty(spark, sf0001, scratch_dir):
    ratings = tables.ratings(spark, sf0001)
    rows = ratings.toPandas()
    path = scratch_dir + "/chosen"
    settings = (("once", 1.0), ("per_rating", 0.1))
    got = model_tuning.tune(ratings, path, settings).collect()
    assert [(r.penalty, r.reg) for r in got] == list(settings)

    early, late = rows[rows.ts < model_tuning.VALID_FROM], rows[rows.ts >= model_tuning.TEST_FROM]
    between = rows[(rows.ts >= model_tuning.VALID_FROM) & (rows.ts < model_tuning.TEST_FROM)]
    known = lambda part, base: part[part.user_id.isin(base.user_id) & part.item_id.isin(base.item_id)]
    assert {r.n_valid for r in got} == {len(known(between, early))}
    assert got[0].train_rmse < early.rating.std(ddof=0)
    chosen, = [r for r in got if r.chosen]
    assert chosen.valid_rmse == min(r.valid_rmse for r in got)

    tested = known(late, rows[rows.ts < model_tuning.TEST_FROM])
    assert {r.n_test for r in got} == {len(tested)}
    users, items = ({r.id: np.array(r.factors) for r in side.collect()} for side in saved_factors(spark, path))
    errors = [r.rating - users[r.user_id] @ items[r.item_id] for r in tested.itertuples()]
    assert chosen.test_rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
    assert all(r.test_rmse is None for r in got if not r.chosen)


def test_nothing_to_choose_from(spark, sf0001, scratch_dir):
    got = model_tuning.tune(tables.ratings(spark, sf0001).limit(0), scratch_dir + "/none", (("once", 1.0),)).collect()
    assert [tuple(r) for r in got] == [("once", 1.0, None, 0, None, True, 0, None)]


def test_ratings_are_laid_out_once_for_all_settings(spark, sf0001, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(als_blocks, "materialize", lambda df, name: written.append(name) or materialize(df, name))
    got = model_tuning.tune(tables.ratings(spark, sf0001), scratch_dir + "/once").collect()
    assert len(got) == 4 and written.count("placed-ratings") == 2  # all settings, then the chosen one anew


@pytest.mark.parametrize("block_ratings", [500_000, 60])
def test_models_trained_together_equal_those_trained_alone(spark, sf0001, monkeypatch, block_ratings):
    monkeypatch.setattr(als_blocks, "BLOCK_RATINGS", block_ratings)  # 60: busy users and movies are split
    monkeypatch.setattr(als_blocks, "WORTHWHILE", 100)
    ratings, penalties = tables.ratings(spark, sf0001), [(1.0, False), (0.1, True)]
    together = als_models(ratings, penalties, rounds=2)
    for model, (reg, per_rating) in enumerate(penalties):
        for got, alone in zip(together, als(ratings, reg=reg, per_rating=per_rating, rounds=2)):
            got = {r.id: r.factors for r in got.where(f"model = {model}").collect()}
            alone = {r.id: r.factors for r in alone.collect()}
            assert got.keys() == alone.keys()
            assert all(np.allclose(got[i], alone[i], atol=1e-8) for i in alone)


@pytest.mark.parametrize("cell_ratings", [2_000_000, 100])
def test_errors_of_several_models(spark, monkeypatch, cell_ratings):
    monkeypatch.setattr(factorization, "CELL_RATINGS", cell_ratings)
    monkeypatch.setattr(factorization, "RATINGS_AT_ONCE", 30)
    rng = np.random.default_rng(1)
    rows = [(int(u), int(i), float(r), ("a", "b")[u % 2]) for u, i, r in zip(*rng.integers(0, 40, (2, 900)), rng.integers(1, 6, 900))]
    sides = [[(m, k, rng.random(3).tolist()) for m in (0, 1) for k in range(m, 30 + m)] for _ in range(2)]
    users, items = ({(m, k): np.array(f) for m, k, f in side} for side in sides)
    got = model_errors(spark.createDataFrame(rows, "user_id long, item_id long, rating double, part string"),
                       *(spark.createDataFrame(side, "model int, id long, factors array<double>") for side in sides))
    wanted = {}
    for m in (0, 1):
        for u, i, r, part in rows:
            if (m, u) in users and (m, i) in items:
                wanted.setdefault((m, part), []).append((r - users[m, u] @ items[m, i]) ** 2)
    assert {(r.model, r.part): (r.n, pytest.approx(r.rmse)) for r in got.collect()} == {
        k: (len(v), np.sqrt(np.mean(v))) for k, v in wanted.items()}
