"""K-means and item similarity against numpy and exact rational arithmetic."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ratewise.plans import clustering as C
from ratewise.sources import tables


def _points(spark, folder):
    pdf = C.matrix_points(tables.item_user_matrix(spark, folder)).toPandas()
    return pdf.item_id.to_numpy(), np.stack(pdf.features.to_numpy())


def _numpy_kmeans(ids, x, k=10, passes=26):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"0:{ids[i]}".encode()).hexdigest(),
                                                  ids[i]))
    c = x[order[:k]].copy()
    seeds = [ids[i] for i in order[:k]]
    first = None
    for _ in range(passes):
        used = c
        d2 = ((x[:, None, :] - c[None]) ** 2).sum(2)
        a = d2.argmin(1)
        if first is None:
            first = (a.copy(), np.sqrt(d2[np.arange(len(a)), a]))
        new = c.copy()
        for j in range(k):
            if (a == j).any():
                new[j] = x[a == j].mean(0)
        moved = np.sqrt(((new - used) ** 2).sum(1)).max()
        c = new
        if moved < 1e-12:
            break
    return seeds, first, a, c, np.bincount(a, minlength=k)


@pytest.fixture(scope="module")
def kmeans_ref(spark, sf001):
    ids, x = _points(spark, sf001)
    return ids, x, _numpy_kmeans(ids, x)


def test_seeds(spark, sf001, kmeans_ref):
    ids, x, (seeds, *_rest) = kmeans_ref
    got = C.run_kmeans_seeds(spark, sf001).orderBy("cluster").collect()
    assert [r.item_id for r in got] == seeds
    assert [r.cluster for r in got] == list(range(10))


def test_one_assignment_pass(spark, sf001, kmeans_ref):
    ids, x, (_, (a, d), *_rest) = kmeans_ref
    got = {r.item_id: (r.cluster, r.distance)
           for r in C.run_assign_nearest_centroid(spark, sf001).collect()}
    for i, item in enumerate(ids):
        assert got[item][0] == a[i]
        assert abs(got[item][1] - d[i]) < 1e-9


def test_kmeans_matches_numpy(spark, sf001, kmeans_ref):
    ids, x, (_, _, a, c, sizes) = kmeans_ref
    got = {r.item_id: r.cluster for r in C.run_kmeans_items(spark, sf001).collect()}
    assert got == {int(i): int(j) for i, j in zip(ids, a)}
    cents = C.run_kmeans_centroids(spark, sf001).orderBy("cluster").collect()
    assert [r.size for r in cents] == list(sizes)
    assert np.abs(np.array([r.centroid for r in cents]) - c).max() < 1e-9


def test_kmeans_objective_never_increases(spark, sf001):
    pts = C.matrix_points(tables.item_user_matrix(spark, sf001))
    prev = None
    for passes in (1, 2, 4, 8):
        final, _, _ = C.kmeans(pts, max_passes=passes)
        obj = final.selectExpr("sum(distance * distance) AS o").first().o
        assert prev is None or obj <= prev + 1e-9
        prev = obj


def test_fewer_points_than_k_is_an_error(spark):
    # made-up three-point matrix
    pts = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])],
                                "item_id long, features array<double>")
    with pytest.raises(ValueError):
        C.kmeans(pts, k=5)


def test_report_and_genre_mix(spark, sf001, kmeans_ref):
    ids, x, (_, _, a, _, _) = kmeans_ref
    movies = tables.movies(spark, sf001).toPandas().set_index("item_id")
    rep = C.run_cluster_report(spark, sf001).collect()
    exp = []
    for j in range(10):
        members = sorted((int(i) for i, aa in zip(ids, a) if aa == j), reverse=True)[:5]
        exp += [(j, m) for m in members if m in movies.index]
    assert sorted((r.cluster, r.item_id) for r in rep) == sorted(exp)
    mix = {(r.cluster, r.genre): r.n_movies for r in C.run_cluster_genre_mix(spark, sf001).collect()}
    exp_mix: dict = {}
    for i, aa in zip(ids, a):
        if int(i) in movies.index:
            for g in set(movies.loc[int(i), "genres"].split("|")):
                exp_mix[(int(aa), g)] = exp_mix.get((int(aa), g), 0) + 1
    assert mix == exp_mix


def _exact_top(ids, x, k=5):
    """Exact ordering with rational arithmetic: sign(num) * num^2 / den2."""
    xi = x.astype(np.int64)
    n = xi.shape[1]
    sx, sxx = xi.sum(1), (xi * xi).sum(1)
    var = n * sxx - sx * sx
    ok = var > 0
    ids, xi, sx, var = ids[ok], xi[ok], sx[ok], var[ok]
    dots = xi @ xi.T
    out = {}
    for i in range(len(ids)):
        num = n * dots[i] - sx[i] * sx
        keys = []
        for j in range(len(ids)):
            if j == i:
                continue
            v = Fraction(int(num[j]) * abs(int(num[j])), int(var[i]) * int(var[j]))
            keys.append((-v, int(ids[j])))
        keys.sort()
        out[int(ids[i])] = [b for _, b in keys[:k]]
    return out


@pytest.fixture(scope="module")
def exact_neighbours(spark, sf001):
    ids, x = _points(spark, sf001)
    return _exact_top(ids, x)
