"""Repeat removal against a brute-force count of every string."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

from ratewise.llm import suffix_index
from ratewise.llm.suffix_index import SuffixIndex, remove_repeats


def brute(texts: list[str | None], length: int) -> list[tuple[bytes, int, int]]:
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs))
    return out


def corpus(seed: int) -> list[str | None]:
    """Made-up texts: passages shared whole or in part, edited copies, periodic
    text, non-ASCII letters, and empty, null and short rows."""
    r = random.Random(seed)
    fresh = lambda n: "".join(r.choice("abcdé \n") for _ in range(n))
    shared = [fresh(r.randint(60, 400)) for _ in range(5)]
    texts: list[str | None] = [None, "", "ab", "x" * 500, "ab " * 120, "ab " * 40, fresh(3000)]
    for _ in range(60):
        part = r.choice(shared)
        a = r.randint(0, len(part) // 2)
        texts.append(fresh(r.randint(0, 200)) + part[a:a + r.randint(30, 400)] + fresh(r.randint(0, 200)))
    for _ in range(10):
        copy = list(texts[6])
        for _ in range(r.randint(0, 4)):
            copy[r.randrange(len(copy))] = "Z"
        texts.append("".join(copy))
    return texts


@pytest.mark.parametrize("seed,batches,common", [(1, 1, 10_000), (2, 2, 10_000), (3, 3, 10_000), (4, 2, 3)])
def test_matches_brute_force(spark, monkeypatch, seed, batches, common):
    # 3: most repeats count as common
    monkeypatch.setattr(suffix_index, "common_cores", partial(suffix_index.common_cores, least=common))
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)],
                                 "doc_id long, text string, start string").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeats(docs, length=60, batches=batches).collect()}
    assert len(got) == len(texts)
    for i, (kept, removed, runs) in enumerate(brute(texts, 60)):
        assert (bytes(got[i]["kept"]), got[i]["n_removed"], got[i]["n_spans"]) == (kept, removed, runs), i
        assert got[i]["start"] == "extra"
        assert got[i]["n_bytes"] == len((texts[i] or "").encode())


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).count() == 0
    twice = spark.createDataFrame([(None, "q" * 900), (None, "q" * 900), (1, "w" * 500), (1, "w" * 500)],
                                  "doc_id long, text string")
    rows = remove_repeats(twice).collect()
    assert sorted(len(r["kept"]) for r in rows) == [0, 0, 900, 900]


def test_levels_merge_geometrically(spark):
    index = SuffixIndex(spark, 60)
    ranks = []
    for i in range(4):
        index.add(spark.createDataFrame([(i, "".join(chr(97 + (j * j + i) % 26) for j in range(300)))],
                                        "doc_id long, text string"))
        ranks.append([rank for rank, _ in index.levels])
    assert ranks == [[0], [1], [1, 0], [2]]
