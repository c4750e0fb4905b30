"""Quality rules whose cut-offs limit, with proof, how many good texts they reject.

Each rule rejects texts whose ratio (symbols per character, say) exceeds a
cut-off. The cut-offs of a language move together, as one score: a text's
greatest ratio, each measured against what is usual in junk. Labelled texts
decide how strict they are, for each language on its own: from the most lenient
to the strictest, a cut-off of the score is accepted while the exact binomial
(Clopper-Pearson) upper bound of its false rejections stays within the limit.
Testing in this order needs no correction between cut-offs; only the confidence
is divided, by the number of languages, so all promises hold together.

With a limit of 3% and four languages, 144 good texts without a false rejection
prove a cut-off. A language with less evidence has none, and is reported.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.statistics import add_statistics
from ratewise.llm.tables import load
from ratewise.session import materialize

LOG = logging.getLogger(__name__)

# Ratios that junk raises; a text without words has none.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "marks": "try_divide(n_marks, n_words)",
    "same_words": "try_divide(n_same_words, n_words)",
}
# Ratios that are usual in junk: there, a text's score is 1.
USUAL = {"symbols": 0.1, "marks": 0.5, "same_words": 0.3}
CUTOFFS = [round(4 * 0.8 ** i, 6) for i in range(20)]  # of the score, most lenient first
LIMIT = 0.03        # share of good texts that all rules together may reject
CONFIDENCE = 0.95   # that no language exceeds the limit
MIN_WORDS = 50


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials."""
    if k >= n:
        return 1.0
    i = np.arange(k)
    steps = np.log((n - i) / (i + 1)) + math.log(p / (1 - p))
    logs = n * math.log1p(-p) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def choose_cutoff(good: list[int], bad: list[int], limit: float, error: float) -> float | None:
    """The accepted cut-off of the score for one stratum, or None.

    ``good[i]`` and ``bad[i]`` are the labelled texts whose score exceeds
    exactly the last ``len(CUTOFFS) - i`` cut-offs. Among accepted cut-offs the
    most lenient one that still rejects all but a hundredth of the junk wins.
    """
    total, hits, accepted = sum(good), 0, []
    caught = np.cumsum(bad[: len(CUTOFFS)])
    for i, cutoff in enumerate(CUTOFFS):
        hits += good[i]
        # The upper bound is within the limit exactly if so few hits are this unlikely at it.
        if not total or binomial_cdf(hits, total, limit) > error:
            break
        accepted.append((caught[i], cutoff))
    if not accepted or not accepted[-1][0]:
        return None
    return next(c for n, c in accepted if n >= 0.99 * accepted[-1][0])


def calibrate(labelled: DataFrame, stratum: str = "lang", label: str = "quality",
              limit: float = LIMIT, confidence: float = CONFIDENCE) -> dict:
    """Cut-offs by stratum and rule, from statistics of labelled texts.

    The driver gets one count for each stratum, label and cut-off.
    """
    within = lambda name, ratio: F.size(F.filter(
        F.array(*(F.lit(c * USUAL[name]) for c in CUTOFFS)), lambda c: c >= F.expr(ratio)))
    counts = labelled.where(F.col(label).isin(0, 1) & (F.col("n_words") >= MIN_WORDS)).select(
        stratum, label, F.least(*(within(*rule) for rule in RULES.items())).alias("level"),
    ).groupBy(stratum, label, "level").count().collect()
    tallies: dict = {}
    for lang, good, at, n in counts:
        tallies.setdefault(lang, ([0] * (len(CUTOFFS) + 1), [0] * (len(CUTOFFS) + 1)))[0 if good else 1][at] += n
    error = (1 - confidence) / max(1, len(tallies))
    chosen = {lang: choose_cutoff(*both, limit, error) for lang, both in tallies.items()}
    return {(lang, name): c * USUAL[name] for lang, c in chosen.items() if c is not None for name in RULES}


def without_cutoffs(docs: DataFrame, cutoffs: dict, stratum: str = "lang") -> DataFrame:
    """The strata of ``docs`` that only the base rule judges, and their numbers of texts (``n_texts``)."""
    judged = F.lit(False)
    for lang in sorted({lang for lang, _ in cutoffs}, key=repr):
        judged = judged | F.col(stratum).eqNullSafe(F.lit(lang))
    return docs.where(~judged).groupBy(stratum).agg(F.count("*").alias("n_texts"))


def apply_rules(docs: DataFrame, cutoffs: dict, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to texts with statistics.

    A text fails the base rule if it has under 50 words or more than half of
    them in repeated runs. A stratum without an accepted cut-off has no other
    rule; ``without_cutoffs`` lists these.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    broken = F.lit(False)
    for (lang, rule), cutoff in sorted(cutoffs.items(), key=repr):
        broken = broken | (F.col(stratum).eqNullSafe(F.lit(lang))
                           & F.coalesce(F.expr(RULES[rule]) > cutoff, F.lit(False)))
    return docs.withColumn("base_failed", failed).withColumn("kept", ~(failed | broken))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails the base rule, and the verdict.

    Languages without a proven cut-off are logged.
    """
    docs = load(spark, folder, "documents").select("doc_id", "lang", "text")
    counted = materialize(add_statistics(docs).drop("text"), "text-statistics")
    labels = load(spark, folder, "labels").select("doc_id", "quality").distinct()
    cutoffs = calibrate(counted.join(labels, "doc_id"))
    for row in without_cutoffs(counted, cutoffs).orderBy(F.desc("n_texts"), "lang").collect():
        LOG.warning("no cut-off for language %s: its %d texts face the base rule only", row["lang"], row["n_texts"])
    return apply_rules(counted, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")
