"""Lloyd's algorithm with a distance bound for every point.

A point much nearer to its centroid than to any other keeps its cluster while the centroids
move little. In some passes every point is measured against all centroids and stores an
anchor: its cluster, and its distances to the nearest and the second nearest centroid. Later
passes know how far each centroid has moved since. By the triangle inequality, that rules out
a change for most points, and only the others are measured. The sums of a cluster change only
by points that enter or leave it. Once too many points need measuring, anchors are stored anew.

Several models, that is sets of centroids, are fitted in the same passes over the points. Only
their centroids and sums reach the driver, whose size doesn't depend on the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR_AGAIN = 0.3  # share of all distances measured in a pass beyond which new anchors pay
SLACK = 1e-9        # relative gap below which rounding could decide, so that a point is measured
MEASURED = -1       # in place of a cluster: the row counts measured distances


@dataclass
class Fit:
    """A fitted model: its last assignment is to the nearest of ``used``."""

    used: np.ndarray
    means: np.ndarray   # of the clusters of that assignment; an empty one keeps its centroid
    sizes: np.ndarray
    passes: int = 0
    distances: int = 0  # measured in all passes; without bounds, passes * points * clusters


def vectors(column: pa.ListArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Of every row of ``x`` to every centroid."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _anchored(points: DataFrame, models: dict[int, np.ndarray], count: int) -> DataFrame:
    """Points with their cluster and bounds in each of ``count`` models; those not in ``models`` are left blank."""
    width = next(iter(models.values())).shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors(batch.column(0), width)
            near, upper = np.zeros((len(x), count), np.int32), np.zeros((len(x), count))
            lower = np.full((len(x), count), np.inf)
            for m, centroids in models.items():
                squares = squared_distances(x, centroids)
                near[:, m] = squares.argmin(axis=1)  # ties go to the lowest index
                squares.sort(axis=1)
                upper[:, m] = np.sqrt(squares[:, 0])
                if len(centroids) > 1:
                    lower[:, m] = np.sqrt(squares[:, 1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _lists(near), _lists(upper), _lists(lower)], ["features", "near", "upper", "lower"])

    return points.select("features").mapInArrow(
        measure, "features array<double>, near array<int>, upper array<double>, lower array<double>")


def _regrouped(x: np.ndarray, near: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: np.ndarray,
               moved: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The rows that left their anchor's cluster, their new clusters, and the number of distances measured."""
    farthest = moved.argmax()
    others = np.where(near == farthest, np.delete(moved, farthest).max(initial=0.0), moved[farthest])
    lower = lower - others

    def doubtful(upper: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return rows[~(lower[rows] - upper > SLACK * (upper + others[rows]))]

    rows = doubtful(upper + moved[near], np.arange(len(x)))
    measured = len(rows)
    rows = doubtful(np.sqrt(((x[rows] - centroids[near[rows]]) ** 2).sum(axis=1)), rows)
    now = squared_distances(x[rows], centroids).argmin(axis=1)
    left = now != near[rows]
    return rows[left], now[left], measured + len(rows) * len(centroids)


def _changes(anchored: DataFrame, models: dict[int, np.ndarray], anchors: dict[int, np.ndarray], count: int,
             first: bool) -> dict[int, tuple[np.ndarray, int]]:
    """Per model: what to add to each cluster's (size, sums) since its anchor, and the distances measured.

    ``first``: anchors are new, and everything is to be added.
    """
    width = next(iter(models.values())).shape[1]
    moved = {m: np.sqrt(((c - anchors[m]) ** 2).sum(axis=1)) for m, c in models.items()}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors(batch.column(0), width)
            near, upper, lower = (vectors(batch.column(i), count) for i in (1, 2, 3))
            for m, centroids in models.items():
                sums = np.zeros((len(centroids), width + 1))  # the size comes first
                if first:
                    rows, now, measured = np.arange(len(x)), near[:, m], len(x) * len(centroids)
                else:
                    rows, now, measured = _regrouped(x, near[:, m], upper[:, m], lower[:, m], centroids, moved[m])
                    np.subtract.at(sums, near[rows, m], np.insert(x[rows], 0, 1.0, axis=1))
                np.add.at(sums, now, np.insert(x[rows], 0, 1.0, axis=1))
                used = np.flatnonzero(sums.any(axis=1))
                clusters = pa.array(np.append(used, MEASURED).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(clusters), m, np.int32)), clusters,
                     pa.array([*sums[used], np.array([float(measured)])], pa.list_(pa.float64()))],
                    ["model", "cluster", "sums"])

    totals = (anchored.mapInArrow(add_up, "model int, cluster int, sums array<double>")
              .select("model", "cluster", F.posexplode("sums").alias("at", "value"))
              .groupBy("model", "cluster", "at").agg(F.sum("value").alias("value")))
    sums = {m: np.zeros((len(c), width + 1)) for m, c in models.items()}
    measured = dict.fromkeys(models, 0)
    for row in totals.collect():  # one number for each coordinate of each centroid
        if row.cluster == MEASURED:
            measured[row.model] = int(row.value)
        else:
            sums[row.model][row.cluster, row.at] = row.value
    return {m: (sums[m], measured[m]) for m in models}


def fit(points: DataFrame, starts: list[np.ndarray], max_passes: int, tol: float) -> list[Fit]:
    """Fit a model from each of ``starts`` to the ``features`` of ``points``.

    Each pass assigns every point to its nearest centroid, ties to the lowest index, and moves
    centroids to the means of their points; one without points stays. A model is done when no
    centroid moves by ``tol`` or more, or after ``max_passes``. ``points`` is read once for
    each set of anchors, so it should be persisted.
    """
    fits = [Fit(c, c, np.zeros(len(c), np.int64)) for c in starts]
    live, anchored, share = set(range(len(fits))), None, 1.0
    for _ in range(int(max_passes)):
        models = {m: fits[m].means for m in sorted(live)}
        first = share > ANCHOR_AGAIN
        if first:
            if anchored is not None:
                anchored.unpersist()
            anchored = _anchored(points, models, len(fits)).persist(StorageLevel.MEMORY_AND_DISK)
            anchors, base = models, dict.fromkeys(models, 0.0)
        changes = _changes(anchored, models, anchors, len(fits), first)
        possible = 0
        for m, (change, measured) in changes.items():
            sums, one = base[m] + change, fits[m]
            if first:
                base[m] = sums
            filled = sums[:, 0] > 0
            means = models[m].copy()
            means[filled] = sums[filled, 1:] / sums[filled, :1]
            fits[m] = Fit(models[m], means, sums[:, 0].astype(np.int64), one.passes + 1, one.distances + measured)
            possible += int(sums[:, 0].sum()) * len(means)
            if np.sqrt(((means - models[m]) ** 2).sum(axis=1)).max() < tol:
                live.remove(m)
        share = 0.0 if first else sum(measured for _, measured in changes.values()) / max(possible, 1)
        if not live:
            break
    if anchored is not None:
        anchored.unpersist()
    return fits
