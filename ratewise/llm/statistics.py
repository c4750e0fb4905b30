"""Counts over whole texts that quality scores and quality rules are made of."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewise.llm.blocks import SPACE, Block, RollingHash, add_columns, blocks, run_hashes

# Characters that running text seldom holds.
SYMBOLS = "#*$%&|<>"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_distinct_words", "n_same_words", "n_capitals", "n_small",
              "n_digits", "n_stops", "n_marks", "n_bars"]


def _in(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
# Byte classes that are counted for each text.
CLASSES = {"word_chars": ~SPACE & FIRST_BYTE, "n_symbols": _in(SYMBOLS),
           "n_capitals": _in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
           "n_small": _in("abcdefghijklmnopqrstuvwxyz"), "n_digits": _in("0123456789"),
           "n_stops": _in(".,;:"), "n_marks": _in("!?"), "n_bars": _in("|")}


def _repeats(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries repeat within their row at all, and which repeat an earlier one."""
    order = np.lexsort((values, rows))
    v, r = values[order], rows[order]
    same = np.zeros(len(v) + 1, dtype=bool)
    same[1:-1] = (v[1:] == v[:-1]) & (r[1:] == r[:-1])
    anywhere, earlier = np.zeros(len(v), dtype=bool), np.zeros(len(v), dtype=bool)
    anywhere[order], earlier[order] = same[:-1] | same[1:], same[:-1]
    return anywhere, earlier


def block_statistics(block: Block) -> dict[str, np.ndarray]:
    """All statistics of the texts of one block."""
    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[block.bounds[1:]] - total[block.bounds[:-1]]

    count = lambda rows: np.bincount(rows, minlength=block.rows)
    out = {name: per_row(table[block.data]) for name, table in CLASSES.items()}
    hashes = RollingHash(block.data)

    starts, ends, rows = block.words()
    words = hashes.of(starts, ends)
    out["n_words"] = count(rows)
    out["n_distinct_words"] = count(rows[~_repeats(words, rows)[1]])
    out["n_same_words"] = count(rows[1:][(words[1:] == words[:-1]) & (rows[1:] == rows[:-1])])
    at, triples = run_hashes(words, rows, 3)
    at = at[_repeats(triples, rows[at])[0]]
    covered = np.zeros(len(words), dtype=bool)
    for j in range(3):
        covered[at + j] = True
    out["n_repeat_words"] = count(rows[covered])

    # A line starts with its text or after a line feed, and counts if it has a word.
    first = np.union1d(block.bounds[:-1][np.diff(block.bounds) > 0], np.flatnonzero(block.data == 10) + 1)
    first = first[first < len(block.data)]
    line = np.searchsorted(first, starts, side="right") - 1
    line = line[np.flatnonzero(np.diff(line, prepend=-1))]
    row = np.searchsorted(block.bounds, first[line], side="right") - 1
    end = np.append(first[1:], len(block.data))[line]
    end = end - (block.data[end - 1] == 10)
    out["n_lines"] = count(row)
    out["n_dup_lines"] = count(row[_repeats(hashes.of(first[line], end), row)[1]])
    return out


def column_statistics(texts: pa.Array) -> list[pa.Array]:
    """The columns of ``STATISTICS`` for one Arrow column of texts."""
    parts = [block_statistics(b) for b in blocks(texts)]
    return [pa.array(np.concatenate([p[name] for p in parts]).astype(np.int64) if parts
                     else np.zeros(0, np.int64)) for name in STATISTICS]


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``STATISTICS``; null and empty texts count zero of everything.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line of the text, and
    ``n_repeat_words`` the words in runs of three that the text holds twice or
    more, the first run included.
    """
    return add_columns(docs, ", ".join(f"{name} long" for name in STATISTICS), column_statistics, text)
