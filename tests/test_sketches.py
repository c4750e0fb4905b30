"""Approximate statistics within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.plans import sketches as K
from ratewise.sources import tables


@pytest.mark.parametrize("size", ["odd_dir", "sf001"])
def test_distinct_reviewers_within_bound(spark, size, request):
    rev = tables.reviews(spark, request.getfixturevalue(size))
    nobody = spark.createDataFrame([("made-up", None)], "business_id string, user_id string")
    rev = rev.select("business_id", "user_id").unionByName(nobody)
    got = {r.business_id: r.n_reviewers_est for r in K.approx_distinct_reviewers(rev).collect()}
    pdf = rev.toPandas()
    pdf = pdf[pdf.business_id.notna()]
    exact = pdf.groupby("business_id").user_id.nunique()
    assert set(got) == set(exact.index)
    for b, e in exact.items():
        assert abs(got[b] - e) <= max(1, 0.05 * e), b


def test_count_quantiles_rank_bound(spark, sf001):
    rev = tables.reviews(spark, sf001)
    got = {r.q: r.value for r in K.approx_review_count_quantiles(rev).collect()}
    pdf = rev.toPandas()
    c = np.sort(pdf[pdf.business_id.notna()].groupby("business_id").size().to_numpy())
    n = len(c)
    for q in (0.5, 0.9, 0.99):
        ranks = np.nonzero(c == got[q])[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_heavy_hitters(spark, odd_dir):
    rev = tables.reviews(spark, odd_dir)
    got = {r.business_id: r.n_est for r in K.heavy_hitter_businesses(rev).collect()}
    pdf = rev.toPandas()
    t = len(pdf)
    counts = pdf[pdf.business_id.notna()].groupby("business_id").size()
    assert {b for b, n in counts.items() if n >= 0.01 * t} <= set(got)
    assert all(counts[b] >= 0.009 * t and abs(got[b] - counts[b]) <= 0.001 * t for b in got)


def test_distinct_users_items(spark, sf001):
    r = tables.ratings(spark, sf001)
    got = K.approx_distinct_users_items(r).first()
    pdf = r.toPandas()
    assert abs(got.n_users_est - pdf.user_id.nunique()) <= 0.02 * pdf.user_id.nunique()
    assert abs(got.n_items_est - pdf.item_id.nunique()) <= 0.02 * pdf.item_id.nunique()
