"""Pairs of groups with the most members in common, against counting every pair."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from ratewise.plans import shared_members
from ratewise.plans.shared_members import CO_REVIEWED_PAIRS_TOP_SQL, run_co_reviewed_pairs_top, top_shared_pairs
from tests.helpers import assert_same_rows, duck


def brute_force(rows, k):
    groups = defaultdict(set)
    for group, member in rows:
        if group is not None and member is not None:
            groups[member].add(group)
    shared = Counter(pair for found in groups.values() for pair in combinations(sorted(found), 2))
    best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:k]
    return [(a, b, n, rank) for rank, ((a, b), n) in enumerate(best, 1)]


def everywhere(r):  # one member is in every group, others in few
    return [(f"g{i:03}", "all") for i in range(300)] + [(f"g{r.randrange(300):03}", f"m{i % 150}") for i in range(400)]


CASES = {
    "skewed": lambda r: [(f"g{int(r.paretovariate(0.7))}", f"m{r.randrange(80)}") for _ in range(3000)],
    "member of all groups": everywhere,
    "only one member shared": lambda r: [(f"g{i:03}", "all") for i in range(200)] + [(f"x{i}", f"x{i}") for i in range(50)],
    "two broad members": lambda r: [(f"g{i:03}", m) for i in range(120) for m in ("p", "q")],
    "fewer pairs than asked": lambda r: [("a", "m"), ("b", "m"), ("c", "m"), ("d", "n"), (None, "m"), ("e", None)],
    "no pairs": lambda r: [("a", "m"), ("b", "n")],
    "no rows": lambda r: [],
}


@pytest.mark.parametrize("case", CASES)
def test_same_pairs_as_brute_force(spark, monkeypatch, case):
    monkeypatch.setattr(shared_members, "MEETING_ROWS", 16)
    rows = CASES[case](random.Random(7))
    table = spark.createDataFrame(rows + rows[:20], "shop string, person string").repartition(4)
    got = [tuple(r) for r in top_shared_pairs(table, "shop", "person", 10, leaders=8).orderBy("rank").collect()]
    assert got == brute_force(rows, 10)


def test_co_reviewed_pairs_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(run_co_reviewed_pairs_top(spark, folder).toPandas(), duck(folder, CO_REVIEWED_PAIRS_TOP_SQL))
