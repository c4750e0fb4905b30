"""From a raw corpus to training tokens.

Junk goes first, then near copies but one, then long passages that documents
share. What is left is mixed to the target weights of its sources and encoded.
Every stage's result is written and read again, so a lost executor costs at most
one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.boosted_trees import keep_good
from ratewise.llm.jaccard_join import keep_one_of_each
from ratewise.llm.mixing import mix
from ratewise.llm.pieces import MODEL, add_pieces
from ratewise.llm.suffix_index import cut_repeats
from ratewise.llm.tables import load
from ratewise.session import materialize

PASSAGE_BYTES = 250  # nearly every passage of over 50 words is as long


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the quality classifier accepts."""
    return keep_good(docs, load(spark, sf_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once."""
    return cut_repeats(docs, PASSAGE_BYTES)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to the target weights of their sources, in shuffled order."""
    return mix(docs, counter="_copy").drop("_copy")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; adds ``piece_ids``."""
    return add_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [("quality classifier", quality), ("near copies", near_copies), ("repeated passages", repeats),
          ("source mixture", mixture), ("piece encoding", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
