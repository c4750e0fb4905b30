"""K-means clustering of movie rating vectors (Lloyd's algorithm).

Points are the distinct item-user matrix rows of the expected width, as
double vectors; the item id is not a coordinate. Starting centroids are the
k points with the smallest md5 of ``"<seed>:<item_id>"`` (deterministic,
no sampling). Each pass assigns every point to its nearest centroid
(Euclidean, ties to the lowest index) and moves each centroid to the mean of
its members; an empty cluster keeps its centroid. Iteration stops when no
centroid moves by ``tol`` or more, or after ``max_passes`` assignment passes;
the last assignment is the result.

Distribution: the points are repartitioned to about 64 MB per partition and
kept on the executors. Passes measure only points whose cluster may have
changed (see :mod:`ratewise.plans.lloyd`); one small shuffle adds up partial
sums per cluster. Only the k centroids -- k x width numbers -- travel to the
driver each pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.operators.ranking import top_k_per_group
from ratewise.plans import lloyd
from ratewise.session import materialize, partitions_for
from ratewise.sources import tables

WIDTH = 100
K = 10
COUNTS = (5, 10, 15, 20, 25, 30)
MAX_PASSES = 26
TOL = 1e-12


def matrix_points(matrix: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct rows of exactly ``width`` elements, none null, as (item_id, features double[])."""
    whole = (F.size("features") == int(width)) & ~F.exists("features", F.isnull)
    rows = matrix.where(whole).select(
        "item_id", F.col("features").cast("array<double>").alias("features"))
    return rows.distinct()


def seed_points(points: DataFrame, k: int = K, seed: int | str = 0) -> DataFrame:
    """The k points with the smallest md5 of ``"<seed>:<item_id>"``, numbered
    0..k-1 in that order. Raises when there are fewer than k points."""
    key = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), F.col("item_id").cast("string")))
    chosen = points.withColumn("_h", key).orderBy("_h", "item_id").limit(int(k))
    chosen = chosen.withColumn(
        "cluster", (F.row_number().over(Window.orderBy("_h", "item_id")) - 1).cast("int"))
    return chosen.select("cluster", "item_id", "features")


def _centroid_matrix(seeds: DataFrame, k: int) -> np.ndarray:
    rows = seeds.orderBy("cluster").collect()
    if len(rows) < k:
        raise ValueError(f"k-means needs at least {k} points, found {len(rows)}")
    return np.array([r["features"] for r in rows], dtype=np.float64)


def assign(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Nearest centroid per point: (item_id, features, cluster, distance)."""
    c = np.asarray(centroids, dtype=np.float64)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(cluster=pd.Series(dtype="int32"),
                                 distance=pd.Series(dtype="float64"))
                continue
            x = np.stack(pdf["features"].to_numpy())
            d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
            best = d2.argmin(axis=1)  # first minimum: ties go to the lowest index
            yield pdf.assign(cluster=best.astype("int32"),
                             distance=np.sqrt(d2[np.arange(len(best)), best]))

    schema = "item_id long, features array<double>, cluster int, distance double"
    return points.mapInPandas(nearest, schema)


def _sized(points: DataFrame, width: int = WIDTH) -> DataFrame:
    """Repartition the points to about 64 MB per partition and keep them on
    the executors for the iterations."""
    n = points.count()
    return points.repartition(partitions_for(n * width * 8.0)).persist(
        StorageLevel.MEMORY_AND_DISK)


def kmeans(points: DataFrame, k: int = K, seed: int | str = 0, max_passes: int = MAX_PASSES,
           tol: float = TOL):
    """Run Lloyd's algorithm. Returns (assignment DataFrame with item_id,
    cluster, distance; final centroids array; sizes array)."""
    points = _sized(points)
    fitted, = lloyd.fit(points, [_centroid_matrix(seed_points(points, k, seed), k)], max_passes, tol)
    final = materialize(assign(points, fitted.used).select("item_id", "cluster", "distance"),
                        "kmeans-assignment")
    points.unpersist()
    return final, fitted.means, fitted.sizes


def cluster_counts(points: DataFrame, ks: Sequence[int] = COUNTS, seed: int | str = 0,
                   max_passes: int = MAX_PASSES, tol: float = TOL) -> DataFrame:
    """How well each number of clusters fits, to choose one: (k, cost, explained, n_empty, largest).

    ``cost`` is the sum of squared distances of points to the mean of their cluster, and
    ``explained`` the share of the cost of one single cluster that this saves (null if that is
    0). All numbers are fitted in the same passes. One larger than the number of points has no row.
    """
    points = _sized(points)
    n = points.count()
    ks = [int(k) for k in ks if k <= n]
    seeds = _centroid_matrix(seed_points(points, max(ks), seed), max(ks)) if ks else np.zeros((0, 0))
    fits = lloyd.fit(points, [seeds[:k] for k in (1, *ks)], max_passes, tol) if ks else []
    width = seeds.shape[1]

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = lloyd.vectors(batch.column(0), width)
            near = (lloyd.squared_distances(x, fitted.used).argmin(axis=1) for fitted in fits)
            cost = [float(((x - fitted.means[at]) ** 2).sum()) for fitted, at in zip(fits, near)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(fits)), pa.int32()), pa.array(cost)], ["model", "cost"])

    found = {} if not ks else {r.model: r.cost for r in points.select("features").mapInArrow(
        costs, "model int, cost double").groupBy("model").agg(F.sum("cost").alias("cost")).collect()}
    points.unpersist()
    rows = [(k, found[m], 1 - found[m] / found[0] if found[0] else None,
             int((fits[m].sizes == 0).sum()), int(fits[m].sizes.max())) for m, k in enumerate(ks, 1)]
    return points.sparkSession.createDataFrame(
        rows, "k int, cost double, explained double, n_empty int, largest long")


def run_choose_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Fit of 5 to 30 clusters of movies, to choose their number."""
    return cluster_counts(matrix_points(tables.item_user_matrix(spark, folder)))


def run_kmeans_seeds(spark: SparkSession, folder: str, k: int = K, seed: int = 0) -> DataFrame:
    """The k starting centroids, chosen by md5 order of seed and item id."""
    points = matrix_points(tables.item_user_matrix(spark, folder))
    seeds = seed_points(points, k, seed)
    n = seeds.count()
    if n < k:
        raise ValueError(f"k-means needs at least {k} points, found {n}")
    return seeds


KMEANS_SEEDS_SQL = """
WITH points AS (
  SELECT DISTINCT item_id, CAST(features AS DOUBLE[]) AS features
  FROM item_user_matrix WHERE len(features) = 100
)
SELECT CAST(row_number() OVER (ORDER BY md5('0:' || CAST(item_id AS VARCHAR)), item_id) - 1
            AS INTEGER) AS cluster,
       item_id, features
FROM points ORDER BY md5('0:' || CAST(item_id AS VARCHAR)), item_id LIMIT 10
"""


def run_assign_nearest_centroid(spark: SparkSession, folder: str, k: int = K,
                                seed: int = 0) -> DataFrame:
    """One assignment pass: every movie vector with its nearest starting centroid and the distance to it."""
    points = matrix_points(tables.item_user_matrix(spark, folder))
    centroids = _centroid_matrix(seed_points(points, k, seed), k)
    return assign(points, centroids).select("item_id", "cluster", "distance")


def run_kmeans_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie vector with its cluster after Lloyd's iterations."""
    final, _, _ = kmeans(matrix_points(tables.item_user_matrix(spark, folder)))
    return final.select("item_id", "cluster")


def centroid_frame(spark: SparkSession, centroids: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """The k final centroids as a small DataFrame (k rows)."""
    rows = [(int(i), [float(v) for v in centroids[i]], int(sizes[i])) for i in range(len(sizes))]
    return spark.createDataFrame(rows, "cluster int, centroid array<double>, size long")


def run_kmeans_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Final centroids and sizes of the movie clusters after Lloyd's iterations."""
    _, centroids, sizes = kmeans(matrix_points(tables.item_user_matrix(spark, folder)))
    return centroid_frame(spark, centroids, sizes)


def cluster_report(assignment: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Per cluster its ``n`` greatest item ids, then those with a movie row,
    with title and genres."""
    top = top_k_per_group(assignment.select("cluster", "item_id"), ["cluster"],
                          [F.col("item_id").desc()], n, "_r")
    return top.join(movies.select("item_id", "title", "genres"), "item_id").select(
        "cluster", "item_id", "title", "genres")


def run_cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    final, _, _ = kmeans(matrix_points(tables.item_user_matrix(spark, folder)))
    return cluster_report(final, tables.movies(spark, folder))


def cluster_genre_mix(assignment: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies per (cluster, genre): each clustered, catalogued movie counts
    once in every genre of its list."""
    mg = movies.select("item_id", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
    joined = assignment.select("cluster", "item_id").join(mg, "item_id").distinct()
    return joined.groupBy("cluster", "genre").agg(F.count_distinct("item_id").alias("n_movies"))


def run_cluster_genre_mix(spark: SparkSession, folder: str) -> DataFrame:
    final, _, _ = kmeans(matrix_points(tables.item_user_matrix(spark, folder)))
    return cluster_genre_mix(final, tables.movies(spark, folder))
