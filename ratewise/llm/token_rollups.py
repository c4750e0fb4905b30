"""Token totals by source, language and tokenizer version, kept by signed changes.

Documents are counted once. Inserts add their counts, deletes subtract them and
a revised document does both, so totals are sums over all committed changes and
never need the corpus again.
"""

from __future__ import annotations

import base64
import os
import uuid
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.blocks import add_columns
from ratewise.llm.tables import load
from ratewise.session import materialize, scratch_path

VOCABULARY = "byte_bpe_50k.tiktoken"
# How text is split before byte pairs merge; part of the vocabulary's definition.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
BATCHES = 4


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def add_token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``tokenizer`` (the vocabulary file's name); null texts have no tokens.

    The driver reads the file, so executors need no copy of it.
    """
    with open(vocabulary, "rb") as file:
        ranks = file.read()

    def count(texts: pa.Array) -> list[pa.Array]:
        encode = _encoding(ranks).encode_ordinary
        return [pa.array([len(encode(t.as_py())) if t.is_valid else 0 for t in texts], pa.int64())]

    return add_columns(docs, "tokens long", count, text).withColumn(
        "tokenizer", F.lit(os.path.basename(vocabulary)))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Counted documents that leave (``before``) with sign -1 and that come (``after``) with +1.

    A revised document stands in both. Either side may be None.
    """
    sides = [side.select(*GROUP, "tokens", F.lit(sign).alias("sign"))
             for side, sign in ((before, -1), (after, 1)) if side is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Add one batch of signed changes to the rollup in ``folder``.

    A batch counts once, however often it is committed: each try writes one new
    file, which appears whole or not at all, and reading takes one try a batch.
    """
    (changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"),
                                 F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
     .withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
     .coalesce(1).write.mode("append").parquet(folder))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens of each source, language and tokenizer version."""
    deltas = spark.read.parquet(folder)
    chosen = deltas.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return (deltas.join(chosen, ["batch", "attempt"], "left_semi").groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0"))


def run_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the whole corpus, committed in batches by document id."""
    docs = load(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    counted = materialize(add_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
                          .drop("text"), "token-counts")
    rollup = scratch_path(spark, "token-rollup")
    for i in range(BATCHES):
        batch = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == i)
        commit(signed_changes(None, batch), rollup, f"documents-{i}")
    return totals(spark, rollup)
