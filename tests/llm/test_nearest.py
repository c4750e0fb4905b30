"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ratewise.llm import nearest as nearest_module
from ratewise.llm.nearest import nearest, run_nearest_vectors


def brute(vectors: dict[int, np.ndarray], queries: list[int], k: int = 20) -> dict[int, list[int]]:
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        scores = (x * vectors[q]).sum(axis=1)
        scores[ids == q] = -np.inf
        out[q] = ids[np.lexsort((ids, -scores))][: min(k, len(ids) - 1)].tolist()
    return out


def recall(rows, truth: dict[int, list[int]]) -> float:
    found: dict = {}
    for r in rows:
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    for q, got in found.items():
        assert [n for n, _ in sorted(got)] == list(range(1, len(truth[q]) + 1))
    return np.mean([len({v for _, v in found[q]} & set(best)) / len(best) for q, best in truth.items()])


def test_recall_on_stored_vectors(spark, sf0001, sf001):
    for folder in (sf0001, sf001):
        rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
        vectors = {r["vec_id"]: np.array(r["embedding"], dtype=float) for r in rows}
        truth = brute(vectors, [i for i in vectors if i % 20 == 0])
        assert recall(run_nearest_vectors(spark, folder).collect(), truth) >= 0.95


def test_uneven_lengths_copies_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(30, 12))
    vectors = {i: centres[i % 30] + 0.4 * rng.normal(size=12) * (1 + i % 3) for i in range(6000)}
    vectors |= {i: np.ones(12) for i in range(6000, 9000)}  # a third are copies of one vector
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(20_000, None), (20_020, [0.0] * 12), (20_040, [1.0] * 11 + [float("nan")]), (20_060, [1.0] * 11 + [None]),
           (20_080, [1.0] * 11 + [float("inf")]), (20_100, [1.0] * 3), (None, [1.0] * 12), (20_120, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(6)
    truth = brute(vectors, [i for i in vectors if i % 100 == 0])
    assert recall(nearest(table.where("vec_id % 100 = 0"), table).collect(), truth) >= 0.9


def test_hundreds_of_lists_of_vectors_without_clusters(spark, monkeypatch):
    monkeypatch.setattr(nearest_module, "LIST_ROWS", 100)
    x = np.random.default_rng(9).normal(size=(30_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)})).repartition(8)
    truth = brute(dict(enumerate(x)), list(range(0, len(x), 100)))
    assert recall(nearest(table.where("vec_id % 100 = 0"), table).collect(), truth) >= 0.9


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<double>")
    rows = nearest(table, table).collect()
    assert recall(rows, brute({i: np.array([1.0, i]) for i in range(5)}, list(range(5)))) == 1
    assert nearest(table.limit(0), table.limit(0)).count() == 0
