"""Keeping a saved rating model current without training it again.

Movie vectors change slowly, so new ratings need only new vectors for the users who gave
them. Each is one ridge system over all ratings of that user against the saved movie
vectors. The updated model is saved under a name of its own; readers
of the earlier one aren't disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.expressions import dot
from ratewise.plans.factorization import (RANK, REG, als_factor_table, ridge_step, saved_factors,
                                          train_factors)
from ratewise.session import materialize, scratch_path
from ratewise.sources import tables

CUTOFF = 1_609_459_200  # 2021-01-01 UTC


def _loss(rows: DataFrame, vectors: DataFrame, name: str, reg: float) -> DataFrame:
    """Per user: squared errors of a vector over the user's rows, plus its penalty."""
    scored = rows.join(vectors.select(F.col("id").alias("user_id"), F.col("factors").alias("x")), "user_id")
    return scored.groupBy("user_id").agg(
        (F.sum((F.col("rating") - dot("x", "y")) ** 2) + reg * F.first(dot("x", "x"))).alias(name))


def fold_in(ratings: DataFrame, model: str, updated: str, cutoff: int = CUTOFF, reg: float = REG,
            rank: int = RANK) -> DataFrame:
    """Give users with ratings from ``cutoff`` on new vectors and save the model under ``updated``.

    ``model`` is where :func:`train_factors` saved the factors. A user's vector is
    fitted to all their ratings, old and new, of movies that the model knows;
    repeats count. All other users and all movies keep their vectors. Returns one row for each
    user updated: n_rows used, whether the model knew the user, and the loss of the
    earlier vector (null if there was none) and of the new one.
    """
    spark = ratings.sparkSession
    users, items = saved_factors(spark, model)
    active = ratings.where(F.col("ts") >= cutoff).select("user_id").distinct()
    taken = (ratings.select("user_id", "item_id", "rating").join(active, "user_id", "left_semi")
             .join(items.select(F.col("id").alias("item_id"), F.col("factors").alias("y")), "item_id"))
    taken = materialize(taken, "ratings-to-fold-in")
    fresh = materialize(ridge_step(taken, items, "user_id", "item_id", rank, reg), "updated-users")
    kept = users.join(fresh, "id", "left_anti")
    als_factor_table(kept.unionByName(fresh), items).write.partitionBy("side").parquet(updated)
    return (taken.groupBy("user_id").agg(F.count("*").alias("n_rows"))
            .join(_loss(taken, users, "loss_before", reg), "user_id", "left")
            .join(_loss(taken, fresh, "loss_after", reg), "user_id")
            .select("user_id", "n_rows", F.col("loss_before").isNotNull().alias("known"), "loss_before", "loss_after"))


def run_fold_in_new_ratings(spark: SparkSession, folder: str, cutoff: int = CUTOFF, model: str | None = None,
                            updated: str | None = None) -> DataFrame:
    """Train and save factors on ratings before a cutoff, then bring users with later ratings up to date."""
    ratings = tables.ratings(spark, folder)
    model, updated = model or scratch_path(spark, "model"), updated or scratch_path(spark, "updated-model")
    train_factors(ratings.where(F.col("ts") < cutoff), model)
    return fold_in(ratings, model, updated, cutoff)
