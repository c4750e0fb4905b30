"""Review analytics against DuckDB SQL over the same tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from ratewise.plans import reviews as R
from ratewise.sources import tables
from tests.helpers import assert_same_rows, duck

CASES = [
    ("top_rated_by_state", R.run_top_rated_by_state, R.TOP_RATED_BY_STATE_SQL),
    ("top_rated_in_region", R.run_top_rated_in_region, R.TOP_RATED_IN_REGION_SQL),
    ("top_rated_details", R.run_top_rated_details, R.TOP_RATED_DETAILS_SQL),
    ("top_rated_details_broadcast", R.run_top_rated_details_broadcast, R.TOP_RATED_DETAILS_SQL),
    ("most_reviewed_outside", R.run_most_reviewed_outside, R.MOST_REVIEWED_OUTSIDE_SQL),
    ("most_reviewed_outside_cogroup", R.run_most_reviewed_outside_cogroup,
     R.MOST_REVIEWED_OUTSIDE_SQL),
    ("business_rating_profile", R.run_business_rating_profile, R.BUSINESS_RATING_PROFILE_SQL),
    ("reviewer_profile", R.run_reviewer_profile, R.REVIEWER_PROFILE_SQL),
    ("rating_leaderboard", R.run_rating_leaderboard, R.RATING_LEADERBOARD_SQL),
    ("reviews_with_business", R.run_reviews_with_business, R.REVIEWS_WITH_BUSINESS_SQL),
    ("dangling_review_businesses", R.run_dangling_review_businesses,
     R.DANGLING_REVIEW_BUSINESSES_SQL),
    ("search_address", R.run_search_address, R.SEARCH_ADDRESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).toPandas()
    assert_same_rows(got, duck(folder, sql))


def _fold(xs):
    s = xs[0]
    for x in xs[1:]:
        s = (s + x) / 2.0
    return s


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("tail", [3, 128])
def test_pairwise_scores_match_sequential_fold(spark, request, which, tail):
    folder = request.getfixturevalue(which)
    rev = tables.reviews(spark, folder)
    got = R.pairwise_scores(rev, tail).toPandas()
    pdf = rev.toPandas()
    pdf = pdf[pdf.business_id.notna() & pdf.stars.notna()].sort_values("seq", kind="stable")
    expected = {b: _fold(list(g.stars)) for b, g in pdf.groupby("business_id")}
    assert len(got) == len(expected)
    for b, s in zip(got.business_id, got.score):
        assert s == expected[b], b


def test_pairwise_fold_tail_handles_long_constant_runs(spark):
    # made-up rows: a long run of equal stars after a low first value, and
    # an alternating business longer than the tail
    rows = [("a", 1, 1.0)] + [("a", i, 4.0) for i in range(2, 300)]
    rows += [("b", i, 1.0 + (i % 5)) for i in range(1, 400)]
    rows += [("c", 1, 3.0), ("c", 2, 5.0), ("c", 2, 5.0)]
    df = spark.createDataFrame(rows, "business_id string, seq long, stars double")
    got = {r.business_id: r.score for r in R.pairwise_scores(df, 16).collect()}
    for b in ["a", "b", "c"]:
        xs = [s for (bb, _, s) in sorted(rows, key=lambda r: r[1]) if bb == b]
        assert got[b] == _fold(xs)


def test_pairwise_top_ten_ranks(spark, sf001):
    got = R.run_top_rated_pairwise(spark, sf001).toPandas()
    assert list(got["rank"]) == list(range(1, 11))
    assert got.avg_stars.is_monotonic_decreasing


def test_co_reviewed_businesses_brute_force(spark, sf001):
    rev = tables.reviews(spark, sf001)
    pdf = rev.toPandas()
    probe = pdf.business_id.value_counts().index[0]
    got = R.co_reviewed_businesses(rev, probe).toPandas()
    users = set(pdf[pdf.business_id == probe].user_id)
    other = pdf[pdf.business_id.notna() & (pdf.business_id != probe) & pdf.user_id.isin(users)]
    shared = other.groupby("business_id").user_id.nunique().reset_index(name="shared")
    shared = shared.sort_values(["shared", "business_id"], ascending=[False, True]).head(10)
    assert list(got.business_id) == list(shared.business_id)
    assert list(got.shared) == list(shared.shared)


def test_co_reviewed_unknown_business_is_empty(spark, sf001):
    assert R.co_reviewed_businesses(tables.reviews(spark, sf001), "no such id").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_business_review_groups(spark, request, which):
    folder = request.getfixturevalue(which)
    biz, rev = tables.businesses(spark, folder), tables.reviews(spark, folder)
    got = R.business_review_groups(biz, rev, 5).collect()
    bp, rp = biz.toPandas(), rev.toPandas()
    keys = sorted(set(bp.business_id.dropna()) & set(rp.business_id.dropna()),
                  key=lambda s: s.encode())[:5]
    assert sorted(r.business_id for r in got) == sorted(keys)

    def key(t):
        return tuple((x is not None, x) for x in t)

    for r in got:
        eb = sorted([tuple(None if pd.isna(v) else v for v in t) for t in
                     bp[bp.business_id == r.business_id][R.BUSINESS_COLS].itertuples(index=False)],
                    key=key)
        er = sorted([tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v
                           for v in t) for t in
                     rp[rp.business_id == r.business_id][R.REVIEW_COLS].itertuples(index=False)],
                    key=key)
        assert [tuple(x) for x in r.businesses] == eb
        assert [tuple(x) for x in r.reviews] == er


def test_all_groups_cover_shared_keys(spark, sf001):
    biz, rev = tables.businesses(spark, sf001), tables.reviews(spark, sf001)
    got = R.all_business_review_groups(biz, rev)
    bp, rp = biz.toPandas(), rev.toPandas()
    keys = set(bp.business_id.dropna()) & set(rp.business_id.dropna())
    assert got.count() == len(keys)
    sizes = {r.business_id: r.n for r in got.selectExpr("business_id", "size(reviews) AS n").collect()}
    counts = rp.business_id.value_counts()
    assert all(sizes[k] == counts[k] for k in keys)


def test_report_lines_render_region_top_ten(spark, sf001):
    lines = R.run_top_rated_report_lines(spark, sf001).toPandas().sort_values("rank")
    top = R.run_top_rated_in_region(spark, sf001).toPandas().sort_values("rank")
    for line, (_, row) in zip(lines.line, top.iterrows()):
        # addresses may themselves hold tabs, so read the mean from the end
        head, mean = line.rsplit("\t", 1)
        assert head.startswith(row.business_id + "\t")
        assert float(mean) == row.avg_stars
        assert mean == repr(row.avg_stars)
