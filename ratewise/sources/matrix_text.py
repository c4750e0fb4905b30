"""Strict reading of a dense rating matrix from space-separated text.

A line holds an item's id and its rating by every user of a fixed panel, 0 where
there is none. Since a rating's place names its user, a line that lost or gained a
value would give ratings to the wrong users; such lines are set aside whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USERS = 100


def checked_lines(lines: DataFrame, users: int = USERS, line: str = "value") -> DataFrame:
    """Add ``item_id`` and ``ratings`` to each line, or the ``reason`` why it can't be trusted.

    Lines are split at every space, so a missing value keeps its place. Null lines
    count as empty.
    """
    parts = F.split(F.coalesce(F.col(line), F.lit("")), " ", -1)
    ratings = F.transform(F.slice("_parts", 2, users), lambda x: x.try_cast("int"))
    whole = F.forall("_parts", lambda x: x.rlike(r"\A-?[0-9]+\z"))
    reason = (F.when(F.size("_parts") != users + 1, "wrong number of values")
              .when(~whole, "not a whole number")
              .when(F.col("item_id").isNull() | F.exists("ratings", lambda x: x.isNull()), "number out of range"))
    return (lines.withColumn("_parts", parts)
            .withColumns({"item_id": F.get("_parts", 0).try_cast("long"), "ratings": ratings})
            .withColumn("reason", reason).drop("_parts"))


def matrix_ratings(lines: DataFrame, quarantine: str, users: int = USERS, line: str = "value") -> DataFrame:
    """One row (item_id, user_no, rating) for each rating that isn't 0; users count from 1.

    Repeated lines count once. Rejected lines are written to the new folder
    ``quarantine`` as Parquet, with their reasons.
    """
    checked = checked_lines(lines, users, line)
    checked.where(F.col("reason").isNotNull()).select(line, "reason").write.parquet(quarantine)
    return (checked.where(F.col("reason").isNull()).select("item_id", "ratings").distinct()
            .select("item_id", F.posexplode("ratings").alias("_place", "rating"))
            .where("rating != 0").select("item_id", (F.col("_place") + 1).alias("user_no"), "rating"))


def restored_lines(ratings: DataFrame, users: int = USERS) -> DataFrame:
    """The lines (``value``) that rows of :func:`matrix_ratings` came from."""
    known = F.map_from_entries(F.collect_list(F.struct("user_no", "rating")))
    row = F.transform(F.sequence(F.lit(1), F.lit(users)), lambda i: F.coalesce(F.element_at("_known", i), F.lit(0)))
    return ratings.groupBy("item_id").agg(known.alias("_known")).select(
        F.concat_ws(" ", F.col("item_id").cast("string"), row.cast("array<string>")).alias("value"))
