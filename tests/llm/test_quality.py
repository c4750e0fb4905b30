"""Text statistics, quality rules and the quality classifier."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import numpy as np
import pytest

from ratewise.llm import boosted_trees as bt
from ratewise.llm import risk_rules as rr
from ratewise.llm.statistics import add_statistics

ODD = [None, "", " \n\t", "a", "a b c a b c", "x\nx\n\nx \nx", "é|é b\x1cc ¶\n", "w " * 300,
       "one two three\nfour\none two three\nfour\x0bfive", "\n\n a b\n a b\na b", "Ü* #<>&$%|"]


def brute(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if runs[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(covered), "n_distinct_words": len(set(words)), "n_lines": len(lines)}


def test_statistics_match_brute_force(spark):
    r = random.Random(4)
    texts = ODD + ["".join(r.choice("ab é\n*") for _ in range(r.randint(0, 400))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = add_statistics(docs.repartition(3)).collect()
    assert len(got) == len(texts)
    for row in got:
        assert {k: row[k] for k in brute("")} == brute(texts[row["doc_id"]]), repr(texts[row["doc_id"]])
    assert add_statistics(docs.limit(0)).count() == 0


@pytest.mark.parametrize("k,n,p", [(0, 30, 0.1), (3, 50, 0.02), (49, 50, 0.5), (50, 50, 0.5)])
def test_binomial_bound_is_exact(k, n, p):
    assert rr.binomial_cdf(k, n, p) == pytest.approx(
        sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_rules_need_evidence_and_spare_good_texts(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(6))
    rows = [(i, "en", " ".join(word() + ("*" if i % 5 == 0 else "") for _ in range(60)), int(i % 5 > 0))
            for i in range(3000)]
    rows += [(10_000 + i, "rare", " ".join(word() + "*" for _ in range(60)), 0) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, quality int")
    counted = add_statistics(docs).cache()
    cutoffs = rr.calibrate(counted)
    assert {lang for lang, _ in cutoffs} == {"en"}
    kept = {x["doc_id"]: x["kept"] for x in rr.apply_rules(counted, cutoffs).collect()}
    assert all(kept[i] == bool(good) for i, lang, _, good in rows if lang == "en")
    assert all(kept[i] for i, lang, _, _ in rows if lang == "rare")  # no good text proves a cut-off there


def test_some_hundred_good_texts_prove_a_cutoff(spark):
    clean, noisy, loud = ({"n_symbols": n, "n_marks": m} for n, m in ((0, 1), (40, 0), (0, 90)))
    rows = [(lang, int(i >= 40), 100, 500, kind["n_symbols"], kind["n_marks"], 0, 0)
            for lang, total in (("de", 340), ("en", 900), ("es", 340), ("fr", 340), ("it", 90)) for i in range(total)
            for kind in [clean if i >= 40 else noisy if i % 2 else loud]]
    counted = spark.createDataFrame(rows, "lang string, quality int, n_words long, word_chars long, n_symbols long, "
                                          "n_marks long, n_same_words long, n_repeat_words long")
    cutoffs = rr.calibrate(counted)
    assert {lang for lang, _ in cutoffs} == {"de", "en", "es", "fr"}
    judged = rr.apply_rules(counted, cutoffs)
    assert judged.where("lang != 'it' AND kept != (quality = 1)").count() == 0
    assert [tuple(r) for r in rr.without_cutoffs(counted, cutoffs).collect()] == [("it", 90)]


def test_texts_without_words_fail_the_base_rule_whatever_the_cutoffs(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "en", ""), (2, "de", None), (3, "en", "word " * 20 + " ".join(map(str, range(80))))],
                                 "doc_id long, lang string, text string")
    add_statistics(docs).write.parquet(f"{scratch_dir}/counted")
    cutoffs = {(lang, rule): 0.5 for lang in ("de", "en") for rule in rr.RULES}
    judged = rr.apply_rules(spark.read.parquet(f"{scratch_dir}/counted"), cutoffs)
    assert {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judged.collect()} == {
        1: (True, False), 2: (True, False), 3: (False, True)}


def test_trees_learn_a_boundary():
    rng = np.random.default_rng(6)
    x = rng.random((4000, 5))
    y = ((x[:, 1] > 0.4) & (x[:, 3] < 0.7)).astype(float)
    model = bt.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.98
    assert np.allclose(bt.fit(x[:0], y[:0]).scores(x), 0.5)


def test_classifier_on_held_out_texts(spark, sf001):
    got = bt.run_quality_scores(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = got.where("held_out").join(labels, "doc_id").collect()
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert np.mean([x["predicted"] == x["quality"] for x in rows]) > 0.93


def test_classifier_keeps_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, "", "b")], "doc_id long, text string, score string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert bt.keep_good(docs, none).columns == docs.columns
    assert bt.keep_good(docs, none).count() == 3
