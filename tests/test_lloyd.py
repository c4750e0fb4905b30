"""Clustering with distance bounds against plain Lloyd passes in numpy."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ratewise.plans import clustering, lloyd
from ratewise.sources import tables


def _plain(x, centroids, passes=26, tol=1e-12):
    """Means, sizes and assignment of the last pass, and the number of passes."""
    for n in range(1, passes + 1):
        near = ((x[:, None, :] - centroids[None]) ** 2).sum(2).argmin(1)
        means = np.array([x[near == j].mean(0) if (near == j).any() else c for j, c in enumerate(centroids)])
        moved = np.sqrt(((means - centroids) ** 2).sum(1)).max()
        centroids = means
        if moved < tol:
            break
    return means, np.bincount(near, minlength=len(means)), near, n


def _frame(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)],
                                 "item_id long, features array<double>")


def test_models_fitted_together_equal_plain_passes_and_measure_less(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.integers(0, 6, 8) * 4 + rng.integers(0, 4, (150, 8)) for _ in range(12)]).astype(float)
    rng.shuffle(x)
    starts = [x[:k].copy() for k in (1, 6, 14)]
    fits = lloyd.fit(_frame(spark, x).repartition(4).persist(), starts, 26, 1e-12)
    for start, got in zip(starts, fits):
        means, sizes, near, passes = _plain(x, start)
        assert np.abs(got.means - means).max() < 1e-9
        assert list(got.sizes) == list(sizes) and got.passes == passes
        assert (lloyd.squared_distances(x, got.used).argmin(1) == near).all()
    assert fits[2].passes > 4
    assert fits[2].distances < 0.7 * fits[2].passes * len(x) * 14


@pytest.mark.parametrize("x, k", [
    ([[1, 1]] * 5 + [[3, 1]] * 5 + [[2, 1]], 3),  # equal starts: the second one stays empty; a point halfway
    ([[0, 0], [2, 0], [1, 0], [1, 5]], 2),
    ([[7, 7]], 1),
])
def test_ties_equal_points_and_empty_clusters(spark, x, k):
    x = np.array(x, dtype=float)
    got, = lloyd.fit(_frame(spark, x), [x[:k].copy()], 26, 1e-12)
    means, sizes, _, _ = _plain(x, x[:k].copy())
    assert np.abs(got.means - means).max() < 1e-12 and list(got.sizes) == list(sizes)


def test_fit_of_each_number_of_clusters(spark, sf001):
    got = {r.k: r for r in clustering.run_choose_cluster_count(spark, sf001).collect()}
    rows = clustering.matrix_points(tables.item_user_matrix(spark, sf001)).toPandas()
    x, ids = np.stack(rows.features.to_numpy()), list(rows.item_id)
    order = sorted(range(len(ids)), key=lambda i: hashlib.md5(f"0:{ids[i]}".encode()).hexdigest())
    whole = ((x - x.mean(0)) ** 2).sum()
    assert sorted(got) == [k for k in (5, 10, 15, 20, 25, 30) if k <= len(ids)]
    for k, row in got.items():
        means, sizes, near, _ = _plain(x, x[order[:k]])
        cost = ((x - means[near]) ** 2).sum()
        assert row.cost == pytest.approx(cost) and row.explained == pytest.approx(1 - cost / whole)
        assert (row.n_empty, row.largest) == ((sizes == 0).sum(), sizes.max())


def test_numbers_of_clusters_without_enough_points(spark):
    same = _frame(spark, np.ones((3, 4)))
    assert [tuple(r) for r in clustering.cluster_counts(same, (2, 3, 4)).collect()] == [
        (2, 0.0, None, 1, 3), (3, 0.0, None, 2, 3)]
    assert clustering.cluster_counts(same.limit(0)).collect() == []
