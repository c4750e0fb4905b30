"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are grouped around centroids into posting lists. A vector near a border
is replicated to every list whose centroid is almost as near as the nearest one.
Centroids are few, so stored vectors and queries find theirs in memory, by
walking a neighbour graph. A query reads the lists whose distance is within a
ratio of the nearest one's. The ratio depends on the vectors: it is small if they
form clusters, and takes in a large part of all lists if they point anywhere. The
true neighbours of some queries, found by brute force, show what it has to be.

Lists are read in rounds, the nearest ones first, each round several times as
many as before. A list then gives only candidates that reach the query's worst
neighbour so far, so candidates hardly grow with the number of lists. Long lists
are split into blocks that separate tasks score.

Inner products become distances by one more coordinate, which gives all vectors
the same length; it is zero for a query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import load
from ratewise.session import materialize

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000   # most vectors that centroids are fitted on
LIST_ROWS = 400        # vectors per centroid, while the sample has 8 for each
BLOCK_ROWS = 4_000     # vectors that one task scores at once
REPLICAS, BORDER = 4, 1.06    # lists of a vector, and their greatest distance ratio
TRIALS, RECALL = 256, 0.95    # queries that decide how far lists are read, and the share of neighbours to find
FIRST_LISTS, GROWTH = 4, 4    # lists of a query's first round, and how much the rounds grow
DEGREE, BEAM, ENTRIES = 16, 48, 8


@dataclass
class CentroidGraph:
    """Centroids, each linked with its nearest ones and with the next in order."""

    points: np.ndarray
    links: np.ndarray
    gap: float  # median distance from a centroid to the next one

    @classmethod
    def build(cls, points: np.ndarray) -> CentroidGraph:
        n = len(points)
        links, gaps = np.empty((n, min(DEGREE, n - 1) + 1), dtype=np.int64), np.ones(n)
        for i in range(n):
            far = ((points - points[i]) ** 2).sum(1)
            far[i] = np.inf
            links[i, :-1] = np.argsort(far, kind="stable")[: links.shape[1] - 1]
            links[i, -1] = (i + 1) % n  # keeps separate groups connected
            if n > 1:
                gaps[i] = np.sqrt(far.min())
        return cls(points, links, float(np.median(gaps)))

    def limit(self, nearest: np.ndarray, reach: float) -> np.ndarray:
        """The distance within ``reach`` of the nearest one, which counts as a gap at least."""
        return reach * np.maximum(nearest, self.gap)

    def search(self, x: np.ndarray, reach: float) -> np.ndarray:
        """Distance from each row to each centroid that it met; infinite for the others.

        All rows walk at once: each opens its nearest unopened centroid until
        ``BEAM`` are open and no other that it met is within ``reach``.
        """
        far = np.full((len(x), len(self.points)), np.inf)
        entries = np.unique(np.linspace(0, len(self.points) - 1, min(ENTRIES, len(self.points))).astype(np.int64))
        far[:, entries] = np.sqrt(((self.points[entries] - x[:, None, :]) ** 2).sum(2))
        waiting, nearest, live, steps = far.copy(), far.min(1), np.arange(len(x)), 0
        while len(live):
            at = waiting[live].argmin(1)
            d = waiting[live, at]
            go = np.isfinite(d) & ((steps < BEAM) | (d <= self.limit(nearest[live], reach)))
            live, at, steps = live[go], at[go], steps + 1
            waiting[live, at] = np.inf
            rows, places = np.nonzero(np.isinf(far[live[:, None], self.links[at]]))
            new, rows = self.links[at[rows], places], live[rows]
            d = np.sqrt(((self.points[new] - x[rows]) ** 2).sum(1))
            far[rows, new] = waiting[rows, new] = d
            np.minimum.at(nearest, rows, d)
        return far


def fit_centroids(x: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """K-means whose crowded centroids lend a place to the sparsest ones."""
    centres = x[np.linspace(0, len(x) - 1, lists).astype(np.int64)].copy()
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
        sizes = np.bincount(near, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
        crowded, sparse = np.argsort(-sizes, kind="stable"), np.argsort(sizes, kind="stable")
        for a, b in zip(crowded, sparse):
            if sizes[a] < 4 * max(1, sizes[b]) or sizes[a] < 8:
                break
            members = np.flatnonzero(near == a)
            centres[b] = x[members[len(members) // 2]]
    return np.unique(centres, axis=0)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Vectors (id, v) that have a direction: not null or zero, only finite numbers.

    Vectors of another length than most are left out; repeated ids count once.
    """
    values = F.col(vector).cast("array<double>")
    sound = (vectors.select(F.col(key).cast("long").alias("id"), values.alias("v")).where(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("v", lambda x: x != 0)))
    common = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("v") == (common["n"] if common else 0))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _stored_lists(vectors: DataFrame, graph: CentroidGraph, longest: float) -> DataFrame:
    """The posting lists that hold each vector: (id, v, list)."""
    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                x = _matrix(part.column(1))
                last = np.sqrt(np.maximum(0, longest ** 2 - (x ** 2).sum(1)))
                far = graph.search(np.column_stack([x, last]), BORDER)
                copies = min(REPLICAS, far.shape[1])
                lists = np.argpartition(far, copies - 1, axis=1)[:, :copies]
                far = np.take_along_axis(far, lists, 1)
                rows, places = np.nonzero(far <= BORDER * far.min(1, keepdims=True) + 1e-12)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), part.column(1).take(pa.array(rows)),
                     pa.array(lists[rows, places].astype(np.int32))], ["id", "v", "list"])

    return vectors.mapInArrow(assign, "id long, v array<double>, list int")


def _read_lists(queries: DataFrame, graph: CentroidGraph, reach: float, sizes: np.ndarray) -> DataFrame:
    """The posting lists that each query reads, and in which round: (id, list, round).

    These are the lists within ``reach``, and more until they hold enough candidates.
    """
    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                x = _matrix(part.column(1))
                far = graph.search(np.column_stack([x, np.zeros(len(x))]), reach)
                lists = np.argsort(far, axis=1, kind="stable")
                far = np.take_along_axis(far, lists, 1)
                before = np.cumsum(sizes[lists], axis=1) - sizes[lists]
                rows, places = np.nonzero(np.isfinite(far) & (
                    (far <= graph.limit(far[:, :1], reach)) | (before < 10 * NEIGHBOURS)))
                ends = FIRST_LISTS * GROWTH ** np.arange(16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(lists[rows, places].astype(np.int32)),
                     pa.array(np.searchsorted(ends, places, side="right").astype(np.int32))], ["id", "list", "round"])

    return queries.mapInArrow(assign, "id long, list int, round int")


def _score(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of one block for each query, by exact products, that reach the query's ``floor``."""
    found = []
    if queries.num_rows and stored.num_rows:
        ids, x = stored["id"].to_numpy(), _matrix(stored["v"])
        asked, q, floors = queries["id"].to_numpy(), _matrix(queries["v"]), queries["floor"].to_numpy()
        for at in range(0, len(asked), 256):
            rough = q[at:at + 256] @ x.T
            rough[asked[at:at + 256, None] == ids] = -np.inf
            least = np.maximum(np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))], floors[at:at + 256])
            # Rounding depends on a row's place in the product, so near ties are summed again alike.
            slack = np.where(np.isfinite(least), 1e-9 * (1 + np.abs(least)), 0)
            for row, near in enumerate((rough >= (least - slack)[:, None]) & np.isfinite(rough)):
                near = np.flatnonzero(near)
                exact = (x[near] * q[at + row]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                best = best[exact[best] >= floors[at + row]]
                found.append((np.full(len(best), asked[at + row]), ids[near][best], exact[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def reach_needed(queries: DataFrame, stored: DataFrame, posted: DataFrame, graph: CentroidGraph, k: int) -> float:
    """How far a query reads lists to find ``RECALL`` of its ``k`` neighbours on average.

    Some queries are compared with every stored vector; the lists that hold
    their neighbours tell at which ratio of distances each neighbour is met first.
    """
    trials = queries.orderBy(F.xxhash64("id")).limit(TRIALS).withColumn("floor", F.lit(-math.inf)).toArrow()
    if not trials.num_rows:
        return 1.0

    def compare(batches):
        for batch in batches:
            yield from _score(trials, pa.Table.from_batches([batch]), k).to_batches()

    true = _best(stored.mapInArrow(compare, "query_id long, vec_id long, score double"), k)
    held = (true.join(posted.select(F.col("id").alias("vec_id"), "list"), "vec_id")
            .groupBy("query_id", "vec_id").agg(F.collect_set("list").alias("lists")).collect())
    x = _matrix(trials["v"])
    far = np.array([np.sqrt(((graph.points - point) ** 2).sum(1)) for point in np.column_stack([x, np.zeros(len(x))])])
    ratios = far / graph.limit(far.min(1, keepdims=True), 1.0)
    row = {query: i for i, query in enumerate(trials["id"].to_pylist())}
    met = np.sort([ratios[row[r["query_id"]], r["lists"]].min() for r in held])
    return max(1.0, float(met[math.ceil(RECALL * len(met)) - 1])) if len(met) else 1.0


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For each query, the ``k`` vectors found with the largest inner product.

    Returns (query_id, rank, vec_id, score), ranks from 1, equal scores by
    smaller id. A vector is no neighbour of a query with its own id. Vectors
    that are null or zero, or hold nulls or numbers that aren't finite, take no
    part on either side.
    """
    stored = usable(vectors, key, vector)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows, longest = stored.select(F.count("*"), F.max(norm)).first()
    drawn = stored.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow()
    sample = _matrix(drawn["v"]) if rows else np.zeros((1, 1))
    longest = longest or 0.0
    lifted = np.column_stack([sample, np.sqrt(np.maximum(0, longest ** 2 - (sample ** 2).sum(1)))])
    lists = max(1, min(math.ceil(rows / LIST_ROWS), len(sample) // 8))
    graph = CentroidGraph.build(fit_centroids(lifted, lists))

    posted = materialize(_stored_lists(stored, graph, longest), "posting-lists")
    sizes = np.zeros(len(graph.points), dtype=np.int64)
    for r in posted.groupBy("list").count().collect():  # one row a centroid
        sizes[r["list"]] = r["count"]
    blocks = F.element_at(F.array(*(F.lit(int(-(-s // BLOCK_ROWS)) or 1) for s in sizes)), F.col("list") + 1)
    held = posted.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    wanted = usable(queries, key, vector)
    reach = reach_needed(wanted, stored, posted, graph, k)
    reads = materialize(_read_lists(wanted, graph, reach, sizes), "lists-to-read")
    best = None
    for r in range((reads.agg(F.max("round")).first()[0] or 0) + 1):
        lists = reads.where(F.col("round") == r)
        asked = wanted.withColumn("floor", F.lit(-math.inf)) if best is None else wanted.join(
            best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor")),
            "id", "left").fillna(-math.inf, "floor")
        asked = (lists.join(asked, "id").select("id", "v", "floor", "list")
                 .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))))
        read = held.join(F.broadcast(lists.select("list").distinct()), "list", "left_semi")  # one number a centroid
        scored = (asked.groupBy("list", "block").cogroup(read.groupBy("list", "block"))
                  .applyInArrow(lambda a, b: _score(a, b, k), "query_id long, vec_id long, score double"))
        if best is not None:
            scored = scored.unionByName(best.drop("rank"))
        best = materialize(_best(scored.distinct(), k), "neighbours-so-far")
    return best.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth vector among all vectors."""
    vectors = load(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
