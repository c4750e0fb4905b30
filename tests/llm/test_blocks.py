"""Fingerprints of byte ranges."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.llm.blocks import RollingHash
from ratewise.llm.jaccard_join import near_copies
from ratewise.llm.statistics import add_statistics


def regular(n: int, letters: str) -> str:
    """A pattern that polynomials modulo a power of two can't tell from its mirror."""
    return "".join(letters[i.bit_count() % 2] for i in range(n))


@pytest.mark.parametrize("size", [64, 1024, 4096, 1 << 19])
def test_regular_patterns_differ(size):
    data = np.frombuffer((regular(size, "ab") + regular(size, "ba") + regular(size, "ab")).encode(), np.uint8)
    one, two, three = RollingHash(data).of(np.arange(3) * size, np.arange(1, 4) * size)
    assert one == three != two


def test_lines_and_words_that_only_look_alike(spark):
    one, two = regular(2048, "ab"), regular(2048, "ba")
    docs = spark.createDataFrame([(1, one), (2, two), (3, f"{one}\n{two}"), (4, f"{one}\n{one}")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_dup_lines"] for r in add_statistics(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 1}
    assert {r["id"]: r["component_id"] for r in near_copies(docs).collect()} == {i: i for i in range(1, 5)}
