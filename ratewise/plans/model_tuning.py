"""Choosing the penalty of the rating model by its errors on later ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.plans.factorization import als_models, model_errors, saved_factors, train_factors
from ratewise.session import materialize, scratch_path
from ratewise.sources import tables

VALID_FROM = 1_593_561_600  # 2020-07-01 UTC
TEST_FROM = 1_609_459_200   # 2021-01-01 UTC
ONCE, PER_RATING = "once", "per_rating"
SETTINGS = ((ONCE, 1.0), (ONCE, 10.0), (PER_RATING, 0.1), (PER_RATING, 1.0))


def _errors(ratings: DataFrame, users: DataFrame, items: DataFrame) -> dict[tuple[int, str], tuple[int, float]]:
    """For each model and ``part`` of the ratings whose user and movie it knows: their number and root mean square error."""
    return {(row.model, row.part): (row.n, row.rmse) for row in model_errors(ratings, users, items).collect()}


def tune(ratings: DataFrame, path: str, settings: Sequence[tuple[str, float]] = SETTINGS,
         valid_from: int = VALID_FROM, test_from: int = TEST_FROM) -> DataFrame:
    """Train one model for each setting (penalty, reg), and the best one anew on all but the latest ratings.

    Ratings before ``valid_from`` train, those before ``test_from`` choose the setting with the least
    error (the first of equals), and the rest test the chosen model, whose factors are saved under ``path``.
    All settings are trained at once, over ratings laid out once. Only ratings whose user and movie were
    trained on count. Rows without a user, movie, rating or time take no part. Returns (penalty, reg, train_rmse,
    n_valid, valid_rmse, chosen, n_test, test_rmse), one row for each setting; test_rmse is null but for the chosen one.
    """
    spark = ratings.sparkSession
    part = F.when(F.col("ts") < valid_from, "train").when(F.col("ts") < test_from, "valid").otherwise("test")
    parts = materialize(ratings.select("user_id", "item_id", "rating", "ts").dropna().withColumn("part", part), "parts")
    known = parts.where("part != 'test'")
    errors = _errors(known, *als_models(parts.where("part = 'train'"), [(reg, penalty == PER_RATING) for penalty, reg in settings]))
    results = [(errors.get((i, "train"), (0, None))[1], *errors.get((i, "valid"), (0, None))) for i in range(len(settings))]
    best = min(range(len(results)), key=lambda i: (results[i][2] is None, results[i][2] or 0.0, i))
    penalty, reg = settings[best]
    train_factors(known, path, reg=reg, per_rating=penalty == PER_RATING)
    saved = (side.withColumn("model", F.lit(best)) for side in saved_factors(spark, path))
    n_test, test_rmse = _errors(parts.where("part = 'test'"), *saved).get((best, "test"), (0, None))
    return spark.createDataFrame(
        [(*setting, *result, i == best, n_test, test_rmse if i == best else None)
         for i, (setting, result) in enumerate(zip(settings, results))],
        "penalty string, reg double, train_rmse double, n_valid long, valid_rmse double, chosen boolean, "
        "n_test long, test_rmse double")


def run_tune_rating_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Errors of the rating model under four penalties; the best one is trained anew and saved."""
    return tune(tables.ratings(spark, folder), path or scratch_path(spark, "chosen-model"))
