"""The conversation trie against one built turn by turn in Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ratewise.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string, a string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
        ends[tuple(turns)].add(conv)
    out = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(x[:-1] == other for x in members if x)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        listed = ",".join(map(str, sorted(ends[node])))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                 len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return out


def nodes(turns, ids=None) -> set[tuple]:
    rows = trie.add_end_digests(*trie.conversation_trie(turns, ids)).collect()
    assert len(rows) == len(set(rows))
    return {(r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
             r["saved_tokens"], r["ends_sha256"]) for r in rows}


@pytest.mark.parametrize("stride", [3, 4096])
def test_same_nodes_as_brute_force(spark, monkeypatch, stride):
    monkeypatch.setattr(trie, "STRIDE", stride)
    r = random.Random(stride)
    # Turns made up for the test; few different texts, so that many openings are shared.
    made = {c * 3: [(r.choice(["user", "assistant"]), r.choice(["", "é", "ab", "abc"])) for _ in range(r.choice([1, 2, 4, 9]))]
            for c in range(60)}
    made |= {1000 + c: made[0] for c in range(40)} | {7: [("user", "x")] * 11}
    rows = [(c, i, role, text, "x", "y") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    silent = [(c,) for c in (*made, 2, 2000, 2000, None)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    assert nodes(turns) == brute_force(made)
    assert nodes(turns, spark.createDataFrame(silent, "conv_id long")) == brute_force(made | {2: [], 2000: []})


def test_odd_rows(spark):
    # Made-up turns: a null comes first, null content is empty, repeated rows are turns of their own.
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "b"), (2, 0, "", ""), (None, 0, "user", "a"),
            (3, 0, "user", "long " * 200_000), (4, 0, "use", "r:a"), (5, 0, "user:", "a")]
    turns = spark.createDataFrame([(*row, None, None) for row in rows], TURNS)
    assert nodes(turns) == brute_force({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")],
                                        3: [("user", "long " * 200_000)], 4: [("use", "r:a")], 5: [("user:", "a")]})
    assert nodes(turns.limit(0)) == set()
    assert nodes(turns.limit(0), turns) == brute_force({i: [] for i in range(1, 6)})
