"""Rating prediction by alternating least squares (ridge regression steps).

Model: rating(u, i) ~ x_u . y_i with rank-``rank`` factors and no bias
terms. A user half-step fixes the item factors and gives every user
    x = (sum y y^T + lambda I)^-1 sum r y
over the user's ratings rows (repeats count, lambda added once, not scaled
by the number of ratings); an item half-step does the same with the roles
swapped. Training alternates, users first.

Distribution: a single half-step is one join of the ratings with the fixed
side's factors and one grouped aggregate of the rank*(rank+1)/2 Gram entries
and the rank right-hand-side entries -- built-in sums, so a popular movie or a
busy user is reduced map-side to one partial row per partition. The small
per-key systems are then solved in Arrow batches with numpy. Training repeats
half-steps many times, so it keeps the ratings in place and ships factors
alone; see :mod:`ratewise.plans.als_blocks`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.expressions import dot
from ratewise.operators.ranking import top_k_per_group
from ratewise.plans import als_blocks
from ratewise.session import materialize, scratch_path
from ratewise.sources import tables

RANK = 5
REG = 1.0
ROUNDS = 10
CELL_RATINGS = 2_000_000    # scored in one task
RATINGS_AT_ONCE = 100_000  # of a cell, scored at once
# Every item goes to each block of users and the other way round, so larger blocks mean fewer copies.
BLOCK_USERS = 16_384
BLOCK_ITEMS = 32_768
USERS_AT_ONCE = 64   # of a block, scored at once
FIRST_ITEMS = 1024   # of a block, ranked first for a bound on the best scores
# Scores within this much of a block's k-th best are passed on, so ties at
# the cut are settled by item id in the final ranking.
SCORE_SLACK = 1e-12


def _constant(rank: int, value: float = 0.5):
    return F.array_repeat(F.lit(float(value)), int(rank))


def _hashed(side: str, id_col: str, rank: int):
    """Deterministic pseudo-random start in [0.1, 1.0) per id and component."""
    comps = []
    for j in range(int(rank)):
        h = F.xxhash64(F.lit(side), F.col(id_col), F.lit(j))
        u = F.pmod(h, F.lit(1 << 24)).cast("double") / float(1 << 24)
        comps.append(F.lit(0.1) + F.lit(0.9) * u)
    return F.array(*comps)


def start_factors(ratings: DataFrame, side: str, rank: int = RANK,
                  init: str = "constant") -> DataFrame:
    """(id, factors) for every distinct user (side='user') or item ('item')."""
    id_col = "user_id" if side == "user" else "item_id"
    ids = ratings.select(F.col(id_col).alias("id")).distinct()
    values = _constant(rank) if init == "constant" else _hashed(side, "id", rank)
    return ids.select("id", values.alias("factors"))


def init_factors(ratings: DataFrame, rank: int = RANK, init: str = "constant") -> DataFrame:
    """Starting vectors: one row per user ('user') and per item ('item')."""
    users = start_factors(ratings, "user", rank, init).select(F.lit("user").alias("side"), "id",
                                                              "factors")
    items = start_factors(ratings, "item", rank, init).select(F.lit("item").alias("side"), "id",
                                                              "factors")
    return users.unionByName(items)


def run_init_factors(spark: SparkSession, folder: str, rank: int = RANK) -> DataFrame:
    return init_factors(tables.ratings(spark, folder), rank)


INIT_FACTORS_SQL = """
SELECT 'user' AS side, user_id AS id, [0.5, 0.5, 0.5, 0.5, 0.5]::DOUBLE[] AS factors
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'item', item_id, [0.5, 0.5, 0.5, 0.5, 0.5]::DOUBLE[] FROM (SELECT DISTINCT item_id FROM ratings)
"""


def _solver(rank: int, reg: float):
    iu = np.triu_indices(rank)

    @F.pandas_udf("array<double>")
    def solve(gram: pd.Series, rhs: pd.Series) -> pd.Series:
        if len(gram) == 0:
            return pd.Series([], dtype=object)
        g = np.stack(gram.to_numpy())
        a = np.zeros((len(g), rank, rank))
        a[:, iu[0], iu[1]] = g
        a[:, iu[1], iu[0]] = g
        a[:, np.arange(rank), np.arange(rank)] += reg
        b = np.stack(rhs.to_numpy())
        x = np.linalg.solve(a, b[..., None])[..., 0]
        return pd.Series(list(x))

    return solve


def ridge_step(ratings: DataFrame, fixed: DataFrame, key: str, other: str,
               rank: int = RANK, reg: float = REG) -> DataFrame:
    """Solve every ``key``'s ridge system against the ``fixed`` factors of
    ``other``. Returns (id, factors) for each key with at least one rating."""
    y = F.col("y")
    joined = ratings.select(key, other, "rating").join(
        fixed.select(F.col("id").alias(other), F.col("factors").alias("y")), other)
    gram = [F.sum(y[i] * y[j]) for i in range(rank) for j in range(i, rank)]
    rhs = [F.sum(F.col("rating") * y[i]) for i in range(rank)]
    systems = joined.groupBy(key).agg(F.array(*gram).alias("g"), F.array(*rhs).alias("b"))
    return systems.select(F.col(key).alias("id"),
                          _solver(rank, reg)(F.col("g"), F.col("b")).alias("factors"))


def ridge_user_step(ratings: DataFrame, rank: int = RANK, reg: float = REG) -> DataFrame:
    """One user half-step from constant 0.5 item factors."""
    items = start_factors(ratings, "item", rank, "constant")
    return ridge_step(ratings, items, "user_id", "item_id", rank, reg).select(
        F.col("id").alias("user_id"), "factors")


def run_ridge_user_step(spark: SparkSession, folder: str) -> DataFrame:
    return ridge_user_step(tables.ratings(spark, folder))


RIDGE_USER_STEP_SQL = """
SELECT user_id, [v, v, v, v, v] AS factors
FROM (SELECT user_id, 0.5 * sum(rating) / (1 + 1.25 * count(*)) AS v FROM ratings GROUP BY user_id)
"""


def als(ratings: DataFrame, rank: int = RANK, reg: float = REG, rounds: int = ROUNDS,
        init: str = "hash", per_rating: bool = False):
    """Train (user_factors, item_factors), each (id, factors), users first.

    The penalty ``reg`` |x|^2 counts once for each vector or, with ``per_rating``, once for each of its ratings."""
    return tuple(side.select("id", "factors") for side in als_models(ratings, [(reg, per_rating)], rank, rounds, init))


def als_models(ratings: DataFrame, penalties: Sequence[tuple[float, bool]], rank: int = RANK, rounds: int = ROUNDS,
               init: str = "hash") -> tuple[DataFrame, DataFrame]:
    """Train one model for each penalty (reg, per_rating) at once: the factors (model, id, factors) of users and items.

    Models are numbered from 0 in the order of ``penalties``."""
    if rounds < 1:
        models = F.explode(F.sequence(F.lit(0), F.lit(len(penalties) - 1))).alias("model")
        return tuple(materialize(start_factors(ratings, side, rank, init).select(models, "id", "factors"), f"als-{side}s")
                     for side in ("user", "item"))
    start = _constant(rank) if init == "constant" else _hashed("item", "id", rank)
    return als_blocks.train(ratings, start, int(rank), [als_blocks.Penalty(float(reg), per_rating) for reg, per_rating in penalties],
                            int(rounds))


def als_factor_table(users: DataFrame, items: DataFrame) -> DataFrame:
    """Both factor tables in one frame: (side, id, factors)."""
    return users.select(F.lit("user").alias("side"), "id", "factors").unionByName(
        items.select(F.lit("item").alias("side"), "id", "factors"))


def run_als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Learn rank-5 user and movie factors by ten rounds of alternating ridge steps; both tables as (side, id, factors)."""
    users, items = als(tables.ratings(spark, folder))
    return als_factor_table(users, items)


def predict(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """x_user . y_item for each pair; null when either side has no factors."""
    u = users.select(F.col("id").alias("user_id"), F.col("factors").alias("xu"))
    i = items.select(F.col("id").alias("item_id"), F.col("factors").alias("yi"))
    joined = pairs.join(u, "user_id", "left").join(i, "item_id", "left")
    return joined.withColumn(
        "prediction", F.when(F.col("xu").isNotNull() & F.col("yi").isNotNull(),
                             dot("xu", "yi"))).drop("xu", "yi")


def model_errors(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """(model, part, n, rmse): errors of each model's x_user . y_item over each ``part`` of the ratings.

    ``users`` and ``items`` are (model, id, factors). Ratings whose user or movie a model doesn't know don't count.

    Users and items are hashed into the rows and columns of a grid, and each rating moves once, into its cell. Factors are
    copied along their row or column, so ratings never carry the factors of all models through a shuffle.
    """
    side = max(1, math.ceil(math.sqrt(ratings.count() / CELL_RATINGS)))
    line = lambda key: F.pmod(F.xxhash64(key), F.lit(side)).cast("int")
    along = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    cells = ratings.select((line("user_id") * side + line("item_id")).alias("cell"), "user_id", "item_id",
                           F.col("rating").cast("double").alias("rating"), "part")
    factors = users.select(along.alias("at"), F.lit(True).alias("user"), "model", "id", "factors").withColumn(
        "cell", line("id") * side + F.col("at")).unionByName(
        items.select(along.alias("at"), F.lit(False).alias("user"), "model", "id", "factors").withColumn(
            "cell", F.col("at") * side + line("id"))).drop("at")

    def score(rated: pa.Table, known: pa.Table) -> pa.Table:
        found = {"model": [], "part": [], "n": [], "total": []}
        parts = pc.unique(rated["part"]).to_pylist()
        part = pc.index_in(rated["part"], pa.array(parts, pa.string())).to_numpy()
        keys, rating = {True: rated["user_id"].to_numpy(), False: rated["item_id"].to_numpy()}, rated["rating"].to_numpy()
        for model in pc.unique(known["model"]).to_pylist() if len(rated) else ():
            mine, sides_of = known.filter(pc.equal(known["model"], model)), {}
            for user in (True, False):
                rows = mine.filter(pc.equal(mine["user"], user)).sort_by("id")
                sides_of[user] = rows["id"].to_numpy(), rows["factors"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            if not all(len(ids) for ids, _ in sides_of.values()):
                continue
            n, total = np.zeros(len(parts), np.int64), np.zeros(len(parts))
            for at in range(0, len(rating), RATINGS_AT_ONCE):
                some, sides, both = slice(at, at + RATINGS_AT_ONCE), [], True
                for user, (ids, values) in sides_of.items():
                    row = np.minimum(np.searchsorted(ids, keys[user][some]), len(ids) - 1)
                    both = both & (ids[row] == keys[user][some])
                    sides.append(values[row])
                error = (rating[some] - np.einsum("ij,ij->i", *sides))[both]
                n += np.bincount(part[some][both], minlength=len(parts))
                total += np.bincount(part[some][both], error ** 2, len(parts))
            for values, more in zip(found.values(), ([model] * len(parts), parts, n, total)):
                values.extend(more)
        return pa.table(found, pa.schema({"model": pa.int32(), "part": pa.string(), "n": pa.int64(), "total": pa.float64()}))

    scored = cells.groupBy("cell").cogroup(factors.groupBy("cell")).applyInArrow(
        score, "model int, part string, n long, total double")
    return scored.where("n > 0").groupBy("model", "part").agg(
        F.sum("n").alias("n"), F.sqrt(F.sum("total") / F.sum("n")).alias("rmse"))


def train_factors(ratings: DataFrame, path: str, rank: int = RANK, reg: float = REG,
                  rounds: int = ROUNDS, per_rating: bool = False) -> None:
    """Learn the factors of users and items and save both tables under ``path``."""
    als_factor_table(*als(ratings, rank, reg, rounds, per_rating=per_rating)).write.mode("overwrite").partitionBy(
        "side").parquet(path)


def saved_factors(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The (user, item) factor tables saved under ``path``."""
    both = spark.read.schema("id long, factors array<double>, side string").parquet(path)
    return tuple(both.where(F.col("side") == side).select("id", "factors")
                 for side in ("user", "item"))


def predicted_ratings(ratings: DataFrame, requests: DataFrame, path: str, rank: int = RANK,
                      reg: float = REG, rounds: int = ROUNDS) -> DataFrame:
    """Train on ``ratings``, save the factors under ``path``, and score the requests.
    To score more requests later, use :func:`score_requests` with the same path."""
    train_factors(ratings, path, rank, reg, rounds)
    return score_requests(requests, path)


def score_requests(requests: DataFrame, path: str) -> DataFrame:
    """Predict requested ratings from the factors saved under ``path``."""
    return predict(requests.select("request_id", "user_id", "item_id"),
                   *saved_factors(requests.sparkSession, path)).select(
        "request_id", "user_id", "item_id", "prediction")


def run_predicted_ratings(spark: SparkSession, folder: str,
                          factors_path: str | None = None) -> DataFrame:
    """Train factors on all ratings, save them, and predict every requested (user, movie) rating; null for unknown ids."""
    return predicted_ratings(tables.ratings(spark, folder), tables.rating_requests(spark, folder),
                             factors_path or scratch_path(spark, "factors"))


def rating_holdout_report(ratings: DataFrame, path: str, cutoff: int = 1_609_459_200) -> DataFrame:
    """Errors of the rating model on ratings from ``cutoff`` (epoch seconds) on, and of two
    simple means, all learned from earlier ratings alone.

    Later ratings count if their user and movie occur in earlier ones. The
    factors are saved under ``path`` and scored from there.
    """
    spark = ratings.sparkSession
    training = ratings.where(F.col("ts") < cutoff)
    train_factors(training, path)
    mean = training.agg(F.avg("rating")).first()[0]
    movie_means = training.groupBy("item_id").agg(F.avg("rating").alias("movie_mean"))
    scored = predict(ratings.select(
        "user_id", "item_id", "rating",
        F.when(F.col("ts") < cutoff, F.lit("train")).otherwise(F.lit("test")).alias("part")),
        *saved_factors(spark, path)).where(F.col("prediction").isNotNull()).join(
        movie_means, "item_id")
    models = {"factors": F.col("prediction"), "global_mean": F.lit(mean).cast("double"),
              "movie_mean": F.col("movie_mean")}
    errors = scored.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *(F.sqrt(F.avg((F.col("rating") - guess) ** 2)).alias(name) for name, guess in models.items()))
    parts = spark.createDataFrame([("train",), ("test",)], "part string")
    report = parts.join(errors, "part", "left").select(
        "part", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.explode(F.array(*(F.struct(F.lit(name).alias("model"), F.col(name).alias("rmse"))
                            for name in models))).alias("m"))
    return report.select("m.model", "part", "n_rows", "m.rmse")


def run_rating_holdout_report(spark: SparkSession, folder: str, cutoff: int = 1_609_459_200,
                              factors_path: str | None = None) -> DataFrame:
    return rating_holdout_report(tables.ratings(spark, folder),
                                 factors_path or scratch_path(spark, "holdout-factors"), cutoff)


def training_error(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Mean squared error of the factors and of the global mean, one row."""
    scored = predict(ratings.select("user_id", "item_id", "rating"), users, items)
    mean = float(ratings.agg(F.avg("rating")).first()[0])
    return scored.agg(
        F.avg((F.col("rating") - F.col("prediction")) ** 2).alias("mse"),
        F.avg((F.col("rating") - F.lit(mean)) ** 2).alias("mse_mean"))


# --------------------------------------------------------------------------
# Top-k recommendations by blocked scoring
# --------------------------------------------------------------------------

def _n_blocks(df: DataFrame, rows_per_block: int) -> int:
    n = df.count()
    return max(1, int(np.ceil(n / float(rows_per_block))))


def best_of(s: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of each row's ``k`` greatest finite entries, with any that tie with the last.

    The first entries of a row give a bound that rules out most of the others without sorting them."""
    first = s[:, :max(k, FIRST_ITEMS)]
    bound = -np.partition(-first, k - 1, axis=1)[:, k - 1]
    rows, cols = np.divmod(np.flatnonzero(s >= bound[:, None] - SCORE_SLACK), s.shape[1])
    scores = s[rows, cols]
    order = np.lexsort((-scores, rows))
    order = order[np.isfinite(scores[order])]
    rows, cols, scores = rows[order], cols[order], scores[order]
    last = np.arange(len(rows)) - np.searchsorted(rows, rows) == k - 1
    kth = np.full(len(s), -np.inf)
    kth[rows[last]] = scores[last]
    near = scores >= kth[rows] - SCORE_SLACK
    return rows[near], cols[near], scores[near]


def recommend(ratings: DataFrame, users: DataFrame, items: DataFrame, candidates: DataFrame,
              k: int = 10, block_users: int = BLOCK_USERS, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For every user, the k candidate items they never rated with the
    greatest score x_u . y_i (ties by item id).

    Users and items are hashed into blocks; each task scores one user block
    against one item block with a numpy matrix product, masks the rated
    pairs routed to that block, and keeps each user's k best (plus ties at
    the cut). Users are shipped to every item block and items to every user
    block; each rating goes to exactly one block. A final per-user top-k
    merges the blocks. A task's memory depends on the block sizes alone, and
    without candidates there are no rows.
    """
    items = items.join(candidates.select(F.col("item_id").alias("id")).distinct(), "id",
                       "left_semi")
    nu = _n_blocks(users, block_users)
    ni = _n_blocks(items, block_items)
    ub = F.pmod(F.xxhash64(F.col("id")), F.lit(nu)).cast("int")
    ib = F.pmod(F.xxhash64(F.col("id")), F.lit(ni)).cast("int")
    user_rows = users.select(ub.alias("_bu"), F.explode(F.sequence(F.lit(0), F.lit(ni - 1)))
                             .alias("_bi"), F.lit(0).alias("kind"), F.col("id").alias("a"),
                             F.lit(None).cast("long").alias("b"), F.col("factors").alias("vec"))
    item_rows = items.select(F.explode(F.sequence(F.lit(0), F.lit(nu - 1))).alias("_bu"),
                             ib.alias("_bi"), F.lit(1).alias("kind"), F.col("id").alias("a"),
                             F.lit(None).cast("long").alias("b"), F.col("factors").alias("vec"))
    rated = ratings.select("user_id", "item_id").distinct().select(
        F.pmod(F.xxhash64(F.col("user_id")), F.lit(nu)).cast("int").alias("_bu"),
        F.pmod(F.xxhash64(F.col("item_id")), F.lit(ni)).cast("int").alias("_bi"),
        F.lit(2).alias("kind"), F.col("user_id").alias("a"), F.col("item_id").alias("b"),
        F.lit(None).cast("array<double>").alias("vec"))
    tasks = user_rows.unionByName(item_rows).unionByName(rated)
    kk = int(k)

    def score_block(pdf: pd.DataFrame) -> pd.DataFrame:
        out_empty = pd.DataFrame({"user_id": pd.Series(dtype="int64"),
                                  "item_id": pd.Series(dtype="int64"),
                                  "score": pd.Series(dtype="float64")})
        u = pdf[pdf["kind"] == 0]
        it = pdf[pdf["kind"] == 1]
        if u.empty or it.empty:
            return out_empty
        uid = u["a"].to_numpy(dtype=np.int64)
        iid = it["a"].to_numpy(dtype=np.int64)
        x, y = np.stack(u["vec"].to_numpy()), np.stack(it["vec"].to_numpy()).T.copy()
        rp = pdf[pdf["kind"] == 2]
        rr = pd.Index(uid).get_indexer(rp["a"].to_numpy(dtype=np.int64))
        cc = pd.Index(iid).get_indexer(rp["b"].to_numpy(dtype=np.int64))
        known = np.flatnonzero((rr >= 0) & (cc >= 0))
        known = known[np.argsort(rr[known], kind="stable")]
        rr, cc = rr[known], cc[known]
        found = []
        for at in range(0, len(x), USERS_AT_ONCE):
            s = x[at:at + USERS_AT_ONCE] @ y
            lo, hi = np.searchsorted(rr, (at, at + USERS_AT_ONCE))
            s[rr[lo:hi] - at, cc[lo:hi]] = -np.inf
            rows, cols, scores = best_of(s, min(kk, s.shape[1]))
            found.append(pd.DataFrame({"user_id": uid[rows + at], "item_id": iid[cols], "score": scores}))
        return pd.concat(found)

    cand = tasks.groupBy("_bu", "_bi").applyInPandas(
        score_block, "user_id long, item_id long, score double")
    ranked = top_k_per_group(cand, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], k)
    return ranked.select("user_id", "rank", "item_id", "score")


def recommend_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = RANK,
                     reg: float = REG, rounds: int = ROUNDS) -> DataFrame:
    """Train once, then recommend each user k catalogued, rated-by-someone
    movies they never rated."""
    users, items = als(ratings, rank, reg, rounds)
    return recommend(ratings, users, items, movies.select("item_id"), k)


def run_recommend_movies(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_movies(tables.ratings(spark, folder), tables.movies(spark, folder))
