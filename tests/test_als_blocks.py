"""Training over stored blocks against the same half-steps as joins."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.plans import als_blocks
from ratewise.plans.factorization import als, ridge_step, start_factors
from ratewise.session import materialize
from ratewise.sources import tables


@pytest.mark.parametrize("block_ratings", [500_000, 60])
def test_same_factors_as_joined_half_steps(spark, sf0001, monkeypatch, block_ratings):
    monkeypatch.setattr(als_blocks, "BLOCK_RATINGS", block_ratings)  # 60: busy users and movies are split
    monkeypatch.setattr(als_blocks, "CHUNK", 100)
    ratings = tables.ratings(spark, sf0001)
    got = als(ratings, rounds=3)
    items = start_factors(ratings, "item", init="hash")
    for _ in range(3):
        users = materialize(ridge_step(ratings, items, "user_id", "item_id"), "users")
        items = materialize(ridge_step(ratings, users, "item_id", "user_id"), "items")
    for mine, wanted in zip(got, (users, items)):
        wanted = {r.id: r.factors for r in wanted.collect()}
        rows = mine.collect()
        assert len(rows) == len(wanted)
        for r in rows:
            assert np.allclose(r.factors, wanted[r.id], atol=1e-8)


def test_rounds_shuffle_no_ratings(spark, sf001, monkeypatch):
    monkeypatch.setattr(als_blocks, "WORTHWHILE", 1000)
    plans = []

    def written(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(als_blocks, "materialize", written)
    als(tables.ratings(spark, sf001), rounds=3)
    for plan in plans[2:]:
        lines = plan.splitlines()
        stored = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line]
        assert stored and not any("Exchange" in line for i in stored for line in lines[i - 2:i])


def test_factors_travel_in_one_row_for_each_pair_of_blocks(spark, sf001, monkeypatch):
    monkeypatch.setattr(als_blocks, "WORTHWHILE", 1000)
    sent = []

    def written(df, name):
        df = materialize(df, name)
        sent.append(df.count() if "source" in df.columns and len(sent) else 0)
        return df

    monkeypatch.setattr(als_blocks, "materialize", written)
    als(tables.ratings(spark, sf001), rounds=2)
    assert 1 <= sent[2] <= spark.sparkContext.defaultParallelism ** 2


def test_no_ratings_give_no_factors(spark, sf0001):
    for side in als(tables.ratings(spark, sf0001).limit(0)):
        assert side.count() == 0
