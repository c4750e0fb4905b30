"""Short codes for vectors: every part of a vector becomes the number of a codebook entry.

Vectors are scaled to whole numbers and cut into equal parts; each part's position has a
codebook of its own. Codebooks are trained by Lloyd's rounds over parts that live
with their entry: rows are partitioned by position, entry and a salt that splits
crowded entries. Each partition sums up the parts that live in it, so a round ships
one row of sums for each entry there. Then parts look for their nearest entry
anew. Those that keep it stay in the files where they are; only the others move
through a shuffle to their new entry's partition.

Sums and distances are whole numbers, so results don't depend on the order of rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.blocks import add_columns
from ratewise.llm.tables import load
from ratewise.session import materialize, scratch_path

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256                # steps to which a component is rounded down
LARGEST = 2 ** 22          # of a scaled component: distances stay exact in double precision
RESIDENTS = 250_000        # parts that live in one partition, about
ROWS = 4096                # vectors compared at once

PART_ROW = "position int, entry int, salt int, part array<long>"


@dataclass
class Codebooks:
    """Entries of whole numbers: position x entry x component."""

    entries: np.ndarray

    def nearest(self, position: int, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part, its nearest entry (the lower of two as near) and their squared distance."""
        book = self.entries[position].astype(float)
        far = (parts ** 2).sum(1)[:, None] - 2 * parts @ book.T + (book ** 2).sum(1)
        best = far.argmin(1)
        return best, far[np.arange(len(parts)), best].astype(np.int64)

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by position, entry and place."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def complete(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, finite))


def _scaled(column: pa.Array) -> np.ndarray:
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(column), -1)


def _check(sound: DataFrame, vector: str, parts: int) -> int:
    """The number of vectors; raises an error if they can't be cut alike or are out of range."""
    size, largest = F.size(vector), F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    rows, least, most, value = sound.select(
        F.count("*"), F.min(size), F.max(size), F.max(largest)).first()
    if rows and (least != most or most % parts):
        raise ValueError(f"vectors must have one length, a multiple of {parts}; found {least} to {most}")
    if rows and SCALE * (value or 0) >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE} in size; found {value}")
    return rows


def _settle(moving: DataFrame) -> DataFrame:
    """Move parts to the partition of their entry."""
    return materialize(moving.repartition("position", "entry", "salt"), "moved-parts")


def _placed(sound: DataFrame, vector: str, books: Codebooks, salts: int) -> DataFrame:
    """All parts of all vectors, each with its nearest entry."""
    parts, width = len(books.entries), books.entries.shape[2]

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                x = _scaled(some.column(0)).reshape(some.num_rows, parts, width)
                salt = pa.array(some.column(1).to_numpy().astype(np.int32))
                for position in range(parts):
                    rows = np.ascontiguousarray(x[:, position])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), position, np.int32)),
                         pa.array(books.nearest(position, rows)[0].astype(np.int32)), salt, _lists(rows)],
                        ["position", "entry", "salt", "part"])

    salt = F.pmod(F.xxhash64(vector, F.monotonically_increasing_id()), F.lit(salts)).cast("int")
    return sound.select(vector, salt.alias("salt")).mapInArrow(cut, PART_ROW)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                    pa.array(rows.ravel().astype(np.int64)))


def _updated(books: Codebooks, resident: DataFrame) -> Codebooks:
    """Entries moved to the mean of the parts that live with them, rounded down; others stay.

    The driver gets one row of sums for each entry.
    """
    entries = books.entries.copy()
    sums = (F.sum(F.col("part")[i]).alias(f"s{i}") for i in range(entries.shape[2]))
    for position, entry, count, *total in (
            resident.groupBy("position", "entry").agg(F.count("*"), *sums).collect()):
        entries[position, entry] = [s // count for s in total]
    return Codebooks(entries)


def _moved(resident: DataFrame, books: Codebooks) -> DataFrame:
    """Where parts live after a change of codebooks; those that keep their entry aren't shuffled."""
    def compare(batches):
        for batch in batches:
            position, entry = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows = batch.column(3).flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)
            nearest = np.zeros(batch.num_rows, np.int32)
            for p in np.unique(position):
                at = np.flatnonzero(position == p)
                for some in np.split(at, range(ROWS, len(at), ROWS)):
                    nearest[some] = books.nearest(p, rows[some])[0]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest), batch.column(2), batch.column(3), pa.array(nearest != entry)],
                ["position", "entry", "salt", "part", "moves"])

    spark, path = resident.sparkSession, scratch_path(resident.sparkSession, "resident-parts")
    resident.mapInArrow(compare, PART_ROW + ", moves boolean").write.partitionBy("moves").parquet(path)
    seen = spark.read.schema(PART_ROW + ", moves boolean").parquet(path)
    return seen.where("NOT moves").drop("moves").unionByName(_settle(seen.where("moves").drop("moves")))


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
          entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``vectors``, trained on all of them; None if there are none.

    Codebooks start as the parts of the vectors with the smallest keys; where keys
    repeat, each row counts. Vectors that are null or hold nulls or numbers that
    aren't finite take no part; the others must have one length.
    """
    sound = complete(vectors.select(key, vector), vector)
    rows = _check(sound, vector, parts)
    if not rows:
        return None
    first = _scaled(sound.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toArrow()[vector].combine_chunks())
    books = Codebooks(first.reshape(len(first), parts, -1).transpose(1, 0, 2).astype(np.int64))
    resident = _settle(_placed(sound, vector, books, -(-rows // RESIDENTS))) if rounds else None
    for done in range(1, rounds + 1):
        books = _updated(books, resident)
        if done < rounds:
            resident = _moved(resident, books)
    return books


def add_codes(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (two hexadecimal digits for each part) and ``error`` (its squared distance).

    Rows without a complete vector are left out. Columns of these names are replaced.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        x = _scaled(column).reshape(len(column), len(books.entries), -1)
        code, error = np.zeros(x.shape[:2], np.uint8), np.zeros(len(x), np.int64)
        for at in range(0, len(x), ROWS):
            some = slice(at, at + ROWS)
            for position in range(x.shape[1]):
                best, far = books.nearest(position, np.ascontiguousarray(x[some, position]))
                code[some, position], error[some] = best, error[some] + far
        return [pa.array([row.tobytes().hex() for row in code], pa.string()), pa.array(error)]

    return add_columns(complete(vectors, vector), "code string, error long", compute, vector)


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its code, its error, the error of all vectors with its label, and the codebooks' digest."""
    vectors = load(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = train(vectors)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = materialize(add_codes(vectors, books).drop("embedding"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
