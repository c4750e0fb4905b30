"""Vector codes against Lloyd's rounds written out in plain Python."""

from __future__ import annotations

import math
import random

import pytest

from ratewise.llm import vector_codes
from ratewise.llm.vector_codes import add_codes, run_vector_codes, train

VECTORS = "vec_id long, embedding array<float>, label int, code string, entry int"


def brute_force(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Codebooks, and the code and error of each vector."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[list(v[p]) for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(p: int, part: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members: dict[int, list] = {}
            for v in cut.values():
                members.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for e, found in members.items():
                books[p][e] = [sum(x) // len(found) for x in zip(*found)]
    codes = {}
    for i, v in cut.items():
        found = [nearest(p, part) for p, part in enumerate(v)]
        codes[i] = ("".join(f"{e:02x}" for _, e in found), sum(far for far, _ in found))
    return books, codes


@pytest.fixture(scope="module")
def made():
    r = random.Random(4)
    vectors = {i * 7: [r.choice([r.gauss(0, 1), 0.5, -0.25]) for _ in range(12)] for i in range(400)}
    return vectors | {3000 + i: vectors[0] for i in range(200)}  # a third of them alike


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "mine", 9) for i, v in vectors.items()], VECTORS).repartition(5)


@pytest.mark.parametrize("rounds, residents", [(0, 9), (1, 9), (2, 250_000), (4, 50)])
def test_same_codes_as_brute_force(spark, made, monkeypatch, rounds, residents):
    monkeypatch.setattr(vector_codes, "RESIDENTS", residents)
    import numpy as np
    single = {i: np.float32(v).tolist() for i, v in made.items()}
    wanted, codes = brute_force(single, 4, 20, rounds)
    table = frame(spark, single)
    books = train(table, parts=4, entries=20, rounds=rounds)
    assert books.entries.tolist() == wanted
    rows = add_codes(table, books).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in rows} == codes
    assert {(r["label"], r["entry"]) for r in rows} == {(1, 9)}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = {1: [1.0, 2.0], 2: None, 3: [1.0, None], 4: [nan, 1.0], 5: [1.0, -inf], 6: [1.0, 2.0], 7: [0.0, 0.0]}
    table = frame(spark, rows)
    books = train(table, parts=2)
    assert books.entries.tolist() == [[[256], [256], [0]], [[512], [512], [0]]]
    assert {r["vec_id"]: r["code"] for r in add_codes(table, books).collect()} == {1: "0000", 6: "0000", 7: "0202"}
    assert train(table.limit(0)) is None
    with pytest.raises(ValueError):
        train(frame(spark, {1: [1.0, 2.0], 2: [1.0, 2.0, 3.0, 4.0]}), parts=2)


def test_query_columns_and_label_sums(spark, odd_dir):
    got = run_vector_codes(spark, odd_dir)
    assert dict(got.dtypes) == {"vec_id": "bigint", "code": "string", "error": "bigint", "label_error": "bigint",
                                "codebooks_sha256": "string"}
    rows = got.collect()
    stored = {r["vec_id"]: r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    sums: dict = {}
    for r in rows:
        label = stored[r["vec_id"]]["label"]
        sums[label] = sums.get(label, 0) + r["error"]
    assert all(r["label_error"] == sums[stored[r["vec_id"]]["label"]] and len(r["code"]) == 32 for r in rows)
