"""Vectorised hashing and word splitting over Arrow text columns.

A text column is cut into blocks of whole documents (half a megabyte each, or
one document if it is longer), so numpy works on flat byte arrays with bounded
memory. Hashes depend only on the bytes hashed, never on the block, the task or
the machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 19
SLICE_BYTES = 4 << 20  # of all columns, worked on and handed back at once
U64 = np.uint64

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = np.asarray(x, dtype=U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BASE = 0x9E3779B97F4A7C15
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525)  # of the two polynomials in a fingerprint


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo ``PRIME``, up to one time more: what lies above 31 bits counts as often again."""
    return (x & U64(PRIME)) + (x >> U64(31))


@lru_cache(maxsize=2)
def _byte_values(base: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U64) * U64(BASE) + U64(base)) % U64(PRIME)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of ``base``, from its zeroth on."""
    powers = np.ones(1, dtype=U64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * U64(pow(base, len(powers), PRIME)) % U64(PRIME)])
    return powers


class RollingHash:
    """64-bit fingerprints of any byte ranges of one array, each in O(1).

    The fingerprint of a range mixes its length with two polynomials in random byte
    values, shifted to position zero. They are taken modulo a prime: modulo a power of two,
    regular patterns collide whatever the base.
    """

    def __init__(self, data: np.ndarray):
        size = max(BLOCK_BYTES, 1 << len(data).bit_length())
        self.fields = []
        for base in BASES:
            sums = np.zeros(len(data) + 1, dtype=U64)
            np.cumsum(_reduced(_byte_values(base)[data] * _powers(base, size)[: len(data)]), out=sums[1:])
            self.fields.append((sums, _powers(pow(base, -1, PRIME), size)))

    def of(self, start, end) -> np.ndarray:
        both = (np.asarray(end) - np.asarray(start)).astype(U64) * U64(0xD6E8FEB86659FD93)
        for shift, (sums, back) in zip((U64(32), U64(0)), self.fields):
            span = _reduced(_reduced(_reduced(sums[end] - sums[start])) * back[start])
            both = both + (span % U64(PRIME) << shift)
        return mix(both)


@dataclass
class Block:
    """Whole documents laid end to end: row i is data[bounds[i]:bounds[i+1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def words(self, where: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row of every run of bytes that are not white space."""
        inside = np.concatenate([[False], ~SPACE[self.data], [False]])
        cut = np.zeros(len(self.data) + 1, dtype=bool)
        cut[self.bounds] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; null texts count as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, payload = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(payload, dtype=np.uint8) if payload else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Block(row, data[bounds[row]: bounds[stop]], bounds[row: stop + 1] - bounds[row])
        row = stop


def slices(part: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """Cut rows into slices of some megabytes."""
    rows = max(1, len(part) * SLICE_BYTES // max(1, part.nbytes))
    for start in range(0, len(part), rows):
        yield part.slice(start, rows)


def run_hashes(word_hash: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every run of ``size`` words inside one row."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    total = np.zeros(n, dtype=U64)
    for j in range(size):
        total = total * U64(BASE) + word_hash[j: j + n]
    inside = np.flatnonzero(rows[:n] == rows[size - 1:])
    return inside, mix(total[inside] + U64(size))


def add_columns(docs: DataFrame, schema: str, compute: Callable[[pa.Array], list],
                text: str = "text") -> DataFrame:
    """Append columns that ``compute`` derives from whole texts, some megabytes at a time.

    All other columns pass through; columns with the new names are replaced.
    """
    new = T.StructType.fromDDL(schema)
    docs = docs.drop(*(f.name for f in new if f.name != text))
    fields = [f for f in docs.schema.fields if f.name not in new.names]
    kept = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + compute(part.column(text)), kept + new.names)

    return docs.mapInArrow(run, T.StructType(fields + new.fields))
