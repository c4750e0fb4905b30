"""Near-copy groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ratewise.llm.jaccard_join import components, keep_one_of_each, near_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus(seed: int) -> dict[int, str | None]:
    """Made-up texts: families of edited copies, chains, shared passages, very
    short texts, and equal, empty and null ones."""
    r = random.Random(seed)
    word = lambda: r.choice(["Aa", "b", "cé", "d*", "Éf"]) + str(r.randint(0, 300))
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b\tc d e", "a b c d e f"]
    passage = [word() for _ in range(40)]
    for size in (6, 9, 12, 20, 45, 130, 400):
        for _ in range(3):
            base = [word() for _ in range(size)]
            for _ in range(8):
                copy = list(base)
                for _ in range(r.randint(0, max(1, size // 28))):
                    at = r.randrange(len(copy))
                    copy[at:at + 1] = r.choice([[], [word()], [copy[at], word()]])
                texts.append(r.choice([" ", "\n"]).join(copy))
                if r.random() < 0.4:
                    base = copy  # a chain: its ends needn't be similar
            texts.append(" ".join(base[: size // 2] + passage + base[size // 2:]))
    r.shuffle(texts)
    return {3 * i + 1: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, 0, "z") for i, t in texts.items()],
                                 "doc_id long, text string, id int, name string").repartition(5)
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs).collect()}
    assert got == brute(texts)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in brute(texts).values()})


def test_components_follow_long_chains(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 103)]
    random.Random(3).shuffle(pairs)
    got = {r["name"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 103: 100}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
