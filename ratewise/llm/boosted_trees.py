"""A quality classifier: gradient-boosted trees over statistics of each text.

Training bins every feature and grows complete trees from gradient histograms,
on a sample of labelled texts whose size is a parameter. The trees are flat
arrays, which executors walk for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.blocks import slices
from ratewise.llm.statistics import STATISTICS, add_statistics, column_statistics
from ratewise.llm.tables import load

TRAINING_ROWS = 20_000  # most labelled texts that the driver fits on
KEEP_SCORE = 0.3
BINS, DEPTH, TREES, RATE, PRIOR = 64, 4, 80, 0.15, 1.0


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Length and ratios of one row of statistics each."""
    c = {k: np.asarray(v, dtype=float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    letters = np.maximum(c["n_capitals"] + c["n_small"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words, c["n_symbols"] / words, c["n_bars"] / words,
        c["n_marks"] / words, c["n_stops"] / words, c["n_digits"] / chars, c["n_capitals"] / letters,
        c["n_repeat_words"] / words, c["n_same_words"] / words, c["n_distinct_words"] / words,
        c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_lines"] / words])


@dataclass
class Trees:
    """Complete trees: node i of a tree has children 2i+1 and 2i+2."""

    prior: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; greater values go right
    leaf: np.ndarray       # trees x leaves

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.prior), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> Trees:
    """Boost ``trees`` trees on the logistic loss; without rows every score is 0.5."""
    inner = 2 ** DEPTH - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Trees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64),
                  np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(y) or y.min() == y.max():
        return model
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, BINS + 1)[1:-1])) for col in x.T]
    bins = np.column_stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T)])
    flat = bins + np.arange(x.shape[1]) * BINS
    score = np.full(len(y), model.prior)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess, node = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for depth in range(DEPTH):
            first, width = 2 ** depth - 1, x.shape[1] * BINS
            at = ((node - first)[:, None] * width + flat).ravel()
            shape = (2 ** depth, x.shape[1], BINS)
            g, h = (np.bincount(at, np.repeat(v, x.shape[1]), 2 ** depth * width).reshape(shape).cumsum(2)
                    for v in (grad, hess))
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + PRIOR) + (whole_g - g) ** 2 / (whole_h - h + PRIOR) \
                - whole_g ** 2 / (whole_h + PRIOR)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            best = gain.reshape(len(gain), -1).argmax(1)
            for i, b in enumerate(best):
                f, at_bin = divmod(int(b), BINS)
                if gain[i, f, at_bin] > 1e-6 and at_bin < len(cuts[f]):
                    model.feature[t, first + i], model.threshold[t, first + i] = f, cuts[f][at_bin]
            f, limit = model.feature[t, node], model.threshold[t, node]
            node = 2 * node + 1 + (x[np.arange(len(y)), f] > limit)
        leaf = node - inner
        model.leaf[t] = RATE * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + PRIOR)
        score += model.leaf[t][leaf]
    return model


def held_out(key: str = "doc_id"):
    """One text in five, by its id, is never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``rows`` labelled texts, drawn by a hash of the id."""
    drawn = (labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & ~held_out())
             .orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    seen = add_statistics(known).drop("text").orderBy("doc_id", "quality").toPandas()
    return fit(features({n: seen[n].to_numpy() for n in STATISTICS}), seen["quality"].to_numpy(float))


def scorer(model: Trees) -> Callable[[Column], Column]:
    """A function from texts to scores, from 0 to 1; null and empty texts are scored as having no words."""
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for part in slices(texts):
            counts = dict(zip(STATISTICS, (c.to_numpy() for c in column_statistics(part))))
            scores.append(model.scores(features(counts)))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return F.arrow_udf(score, "double")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least ``KEEP_SCORE``, with all their columns as they are.

    Only texts decide: rows with a null or repeated id are judged like any other.
    """
    return docs.where(scorer(train(docs, labels))(F.col("text")) >= KEEP_SCORE)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, the prediction, and whether it was held out."""
    docs = load(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, load(spark, folder, "labels"))
    return docs.withColumn("score", scorer(model)(F.col("text"))).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
