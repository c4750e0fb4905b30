"""Alternating least squares over ratings that stay where they are.

Ratings are stored twice: in blocks of whole users and in blocks of whole items. A half-step
solves all users (or items) of a block, for which it needs the factors of the items that
they rated. Every rating knows its block in the other layout, so a block can address the
factors it has solved to exactly the blocks that need them next, once each. Only these
factors are shuffled; ratings never move after they are stored.

Both ends of such a delivery can tell from their ratings which factors it holds. They keep them in the
same order, by block and id, so factors travel as plain numbers, one row for each pair of blocks. The fewer
blocks there are, the less is sent, so there are no more than keep every core busy and memory bounded.

Models that differ in their penalty alone are trained at once. The ratings are laid out once and each model gets a copy
of the blocks, so that several models keep the cores busy with few, large blocks.

A user or item with more ratings than a block should hold is split over several. Each
of its blocks sends sums in place of factors, namely the upper triangle of the matrix, the
right side of its equations and the number of ratings, and sends them with their ids to every
block. Whoever needs the factors adds these up and solves them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.session import materialize

BLOCK_RATINGS = 8_000_000   # most that one block should hold
WORTHWHILE = 20_000         # fewest for which one more task pays
CHUNK = 50_000              # ratings multiplied out, or systems solved, at once
ROUNDS_AT_ONCE = 3          # between two writes of the factors
STORED = ("place int, keys array<long>, counts array<int>, split array<boolean>, seen array<int>, rating array<double>, "
          "others array<long>, to array<int>, row array<int>")
MAIL = "block int, source int, ids array<long>, part array<double>"
RESULT = "model int, id long, part array<double>"


class Penalty(NamedTuple):
    """``reg`` times a vector's squared length, added once or, with ``per_rating``, once for each of its ratings."""

    reg: float
    per_rating: bool = False


def sums_size(rank: int) -> int:
    """Numbers in the sums of one system."""
    return rank * (rank + 3) // 2 + 1


def solve(sums: np.ndarray, rank: int, penalty: Penalty) -> np.ndarray:
    """Factors from the sums (upper triangle, right side, number of ratings) of each system."""
    i, j = np.triu_indices(rank)
    a = np.zeros((len(sums), rank, rank))
    a[:, i, j] = a[:, j, i] = sums[:, :len(i)]
    a[:, np.arange(rank), np.arange(rank)] += penalty.reg * (sums[:, -1:] if penalty.per_rating else 1)
    return np.linalg.solve(a, sums[:, len(i):-1, None])[..., 0]


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _pack(split_last: int):
    """Turn the ratings of one block into one row of arrays, in the order in which half-steps use them."""

    def arrivals(ratings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The others in the order in which their factors come, and the place of each rating's other among them."""
        other = ratings["other"].to_numpy()
        source = np.where(ratings["other_split"].to_numpy(), np.int32(split_last), ratings["target"].to_numpy())
        order = np.lexsort((other, source))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(source[order]) != 0
        other = other[order]
        new[1:] |= np.diff(other) != 0
        seen = np.empty(len(order), np.int32)
        seen[order] = np.cumsum(new, dtype=np.int32) - 1
        return other[new], seen

    def pack(ratings: pa.Table) -> pa.Table:
        # A block can be large, so what isn't needed any more is let go.
        others, seen = arrivals(ratings)
        key = ratings["key"].to_numpy()
        order = np.argsort(key, kind="stable")
        keys, first, counts = np.unique(key[order], return_index=True, return_counts=True)
        key_split = ratings["split"].to_numpy()[order[first]]
        del key
        seen, rating, target = seen[order], ratings["rating"].to_numpy()[order], ratings["target"].to_numpy()[order]
        del order
        whole = np.repeat(~key_split, counts)
        sent = np.repeat(np.arange(len(keys)), counts)[whole]
        sent += target[whole].astype(np.int64) * len(keys)
        to, row = np.divmod(np.unique(sent), len(keys))
        columns = {"keys": keys, "counts": counts.astype(np.int32), "split": key_split, "seen": seen, "rating": rating,
                   "others": others, "to": to.astype(np.int32), "row": row.astype(np.int32)}
        return pa.table({"place": ratings["place"][:1]} | {name: _lists(values[None]) for name, values in columns.items()})

    return pack


def _received(mail: pa.Table, others: np.ndarray, rank: int, penalty: Penalty) -> np.ndarray:
    """The factors of ``others``: first those that came in order, then those that came with ids, as factors or sums to add up."""
    named = np.diff(mail["ids"].combine_chunks().offsets.to_numpy()) > 0
    plain = mail.filter(pa.array(~named)).sort_by("source")["part"].combine_chunks().flatten().to_numpy().reshape(-1, rank)
    if len(plain) == len(others):
        return plain
    rest = mail.filter(pa.array(named))
    ids, place = np.unique(rest["ids"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    parts = rest["part"].combine_chunks().flatten().to_numpy().reshape(len(place), -1)
    values = np.zeros((len(ids), parts.shape[1]))
    np.add.at(values, place, parts)
    values = values[np.searchsorted(ids, others[len(plain):])]
    return np.vstack([plain, values if values.shape[1] == rank else solve(values, rank, penalty)])


def _half_step(rank: int, penalties: Sequence[Penalty], blocks: Sequence[int], last: bool):
    """Solve the keys of one block; address the results to those of its model's ``blocks`` that need them or, at last, return them by id."""
    i, j = np.triu_indices(rank)
    numbers, ids = pa.list_(pa.float64()), pa.list_(pa.int64())
    nothing = pa.schema({"model": pa.int32(), "id": pa.int64(), "part": numbers} if last else {
        "block": pa.int32(), "source": pa.int32(), "ids": ids, "part": numbers})

    def step(stored: pa.Table, mail: pa.Table) -> pa.Table:
        if not len(stored):  # sums go to every block, also to those without ratings
            return nothing.empty_table()
        model, place = stored["model"][0].as_py(), stored["place"][0].as_py()
        penalty, n = penalties[model], len(blocks) // len(penalties)
        mine = blocks[model * n:(model + 1) * n]
        keys, counts, split, seen, rating, others, to, row = (stored[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in (
            "keys", "counts", "split", "seen", "rating", "others", "to", "row"))
        factors = _received(mail, others, rank, penalty)
        group_of = np.repeat(np.arange(len(keys), dtype=np.int32), counts)
        sums = np.zeros((len(keys), sums_size(rank)))
        for at in range(0, len(seen), CHUNK):
            y, group = factors[seen[at:at + CHUNK]], group_of[at:at + CHUNK]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            sums[group[starts]] += np.add.reduceat(
                np.hstack([y[:, i] * y[:, j], y * rating[at:at + CHUNK, None], np.ones((len(y), 1))]), starts)
        solved = np.vstack([solve(sums[at:at + CHUNK], rank, penalty) for at in range(0, len(keys), CHUNK)])
        if last:
            return pa.concat_tables(pa.table({"model": np.full(some.sum(), model, np.int32), "id": keys[some], "part": _lists(values[some])})
                                    for some, values in ((~split, solved), (split, sums)))
        targets, first = np.unique(to, return_index=True)
        none = np.zeros((1, 0), np.int64)
        sent = [(t, none, solved[rows]) for t, rows in zip(targets, np.split(row, first[1:]))]
        if split.any():
            sent += [(t, keys[None, split], sums[split]) for t in range(n)]
        return pa.concat_tables(pa.table({
            "block": pa.array([mine[t]], pa.int32()), "source": pa.array([place], pa.int32()), "ids": _lists(ids),
            "part": _lists(values.reshape(1, -1))}) for t, ids, values in sent)

    return step


def _results(mail: DataFrame, rank: int, penalties: Sequence[Penalty]) -> DataFrame:
    """(model, id, factors) from what blocks sent home; the few ids that were split are solved here."""
    size = sums_size(rank)
    split = mail.where(F.size("part") > rank).groupBy("model", "id").agg(
        F.array(*(F.sum(F.col("part")[i]) for i in range(size))).alias("part"))

    def finish(batches):
        for batch in batches:
            if batch.num_rows:
                model, sums = batch.column(0).to_numpy(), batch.column(2).flatten().to_numpy().reshape(-1, size)
                factors = np.empty((len(sums), rank))
                for m in np.unique(model):
                    factors[model == m] = solve(sums[model == m], rank, penalties[m])
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], _lists(factors)], ["model", "id", "factors"])

    return mail.where(F.size("part") == rank).select("model", "id", F.col("part").alias("factors")).unionByName(
        split.mapInArrow(finish, "model int, id long, factors array<double>"))


def _block_numbers(spark: SparkSession, n: int) -> list[int]:
    """``n`` numbers that hash partitioning deals out evenly, one to each of ``n`` partitions."""
    # Of so many candidates, hardly any partition gets none; its place is then taken by any other number.
    tried = spark.range(20 * n + 100).select(F.col("id").cast("int").alias("b")).select("b", F.pmod(F.hash("b"), F.lit(n)).alias("p"))
    first = sorted(row.b for row in tried.groupBy("p").agg(F.min("b").alias("b")).collect())
    return first + list(range(20 * n + 100, 21 * n + 100 - len(first)))


def _place_of(rows: DataFrame, key: str, other: str, n: int) -> tuple[DataFrame, Column, Column]:
    """Rows with the number of blocks that ``key`` is split over, its place among ``n`` blocks, and whether it is split."""
    # At most one key for every BLOCK_RATINGS ratings has more than that, so they fit a broadcast.
    large = (rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_RATINGS).cast("int").alias(f"{key}_parts"))
             .where(F.col(f"{key}_parts") > 1))
    parts = F.coalesce(F.col(f"{key}_parts"), F.lit(1))
    place = F.pmod(F.xxhash64(key, F.pmod(F.xxhash64(other), parts)), F.lit(n)).cast("int")
    return rows.join(F.broadcast(large), key, "left"), place, parts > 1


def train(ratings: DataFrame, start: Column, rank: int, penalties: Sequence[Penalty], rounds: int) -> tuple[DataFrame, DataFrame]:
    """Factors (model, id, factors) of users and items after ``rounds`` rounds, users first.

    There is one model for each of ``penalties``, numbered in their order. ``start`` gives an item's first factors from
    its ``id``. Every few rounds the factors are written to the shared checkpoint folder, so a lost
    executor costs these rounds at most.
    """
    spark, rows = ratings.sparkSession, ratings.select("user_id", "item_id", "rating").dropna()
    total, cores, models = rows.count(), spark.sparkContext.defaultParallelism, len(penalties)
    n = max(1, -(-total // BLOCK_RATINGS), min(-(-cores // models), total // WORTHWHILE))
    blocks = _block_numbers(spark, models * n)  # n for each model
    rows, user_place, user_split = _place_of(rows, "user_id", "item_id", n)
    rows, item_place, item_split = _place_of(rows, "item_id", "user_id", n)
    rows = materialize(rows.select("user_id", "item_id", "rating", user_place.alias("user_place"), user_split.alias("user_split"),
                                   item_place.alias("item_place"), item_split.alias("item_split")), "placed-ratings")

    def for_each_model(placed: DataFrame) -> DataFrame:
        return placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(models - 1))).alias("model")).withColumn(
            "block", F.get(F.lit(blocks), F.col("model") * n + F.col("place")))

    def layout(side: str, other: str) -> DataFrame:
        placed = rows.select(F.get(F.lit(blocks), F.col(f"{side}_place")).alias("block"), F.col(f"{side}_place").alias("place"),
                             F.col(f"{side}_id").alias("key"), F.col(f"{other}_id").alias("other"),
                             F.col("rating").cast("double").alias("rating"), F.col(f"{other}_place").alias("target"),
                             F.col(f"{side}_split").alias("split"),
                             F.col(f"{other}_split").alias("other_split")).repartition(len(blocks), "block")
        packed = placed.groupBy("block").applyInArrow(_pack(n), STORED)
        return for_each_model(packed).repartition(len(blocks), "block").persist()

    by_user, by_item = layout("user", "item"), layout("item", "user")
    # Only once stored are ratings known to be partitioned by block, so that no half-step shuffles them.
    by_user.count(), by_item.count()

    def step(stored: DataFrame, mail: DataFrame, last: bool = False) -> DataFrame:
        return stored.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(
            _half_step(rank, penalties, blocks, last), RESULT if last else MAIL)

    first = materialize(rows.select(F.col("user_place").alias("place"), F.col("item_id").alias("id")).distinct(), "als-items")
    mail = for_each_model(first).select("block", F.lit(0).alias("source"), F.array("id").alias("ids"), start.alias("part"))
    for done in range(1, rounds):
        mail = step(by_item, step(by_user, mail))
        if done % ROUNDS_AT_ONCE == 0 or done == rounds - 1:
            mail = materialize(mail, "als-items")
    # The last round's users are a result and needed for the items, too.
    home = (materialize(step(by_user, mail, last=True), "als-users"),
            materialize(step(by_item, step(by_user, mail), last=True), "als-items"))
    by_user.unpersist()
    by_item.unpersist()
    if total <= BLOCK_RATINGS:  # nothing was split
        return tuple(side.select("model", "id", F.col("part").alias("factors")) for side in home)
    return tuple(materialize(_results(side, rank, penalties), "als-factors") for side in home)
