"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    counts, columns = [docs.count()], docs.columns
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns[: len(columns)] == columns, name
        assert len(docs.columns) == len(columns) or i == len(corpus_pipeline.STAGES) - 1, name
        counts.append(docs.count())
    whole, good, single, cut, mixed, encoded = counts
    assert whole > good > single == cut
    assert mixed == encoded > 0.7 * cut


def test_no_stage_touches_columns_of_the_caller(spark, sf0001):
    own = {name: f"mine {name}" for name in ("score", "n_bytes", "kept", "copy", "n_spans", "id", "rate")}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({c: F.lit(v) for c, v in own.items()})
    for name, stage in corpus_pipeline.STAGES:
        values = stage(spark, docs, sf0001).select(*own).distinct().collect()
        assert [r.asDict() for r in values] == [own], name


def test_passages_of_over_fifty_words_are_cut(spark):
    r = random.Random(3)
    words = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    passage = words(51)
    docs = spark.createDataFrame([(i, f"{words(80)} {passage} {words(80)}", 0) for i in range(2)],
                                 "doc_id long, text string, n_chars long")
    for row in corpus_pipeline.repeats(spark, docs, "").collect():
        assert passage not in row["text"] and row["n_chars"] == len(row["text"]) < 961


def test_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
