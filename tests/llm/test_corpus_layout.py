"""Sharding, mixing and token rollups."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from ratewise.llm import mixing, shards, token_rollups
from ratewise.session import materialize

DOCS = "doc_id long, text string, source string, lang string, slot string, copy string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i % 50 == 0 else "copy" if i % 3 == 0 else f"text {i} " * (i % 7),
             None if i % 40 == 0 else "big" if i % 3 else "small", "en", "x", "y") for i in range(3000)]
    return spark.createDataFrame(rows + [(7, "text 7", "big", "en", "x", "y")] * 2
                                 + [(None, None, None, None, None, None)], DOCS).repartition(6)


def test_slots_are_gapless_and_every_record_is_kept(docs):
    rows = shards.shuffled_shards(docs, 4, bucket_bytes=2000).collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in rows) == Counter(
        (r["doc_id"], r["text"], r["source"]) for r in docs.collect())
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert set(by_shard) == set(range(4))
    for slots in by_shard.values():
        assert sorted(slots) == list(range(len(slots)))
        assert 600 < len(slots) < 900
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"])) if r["doc_id"]]
    rising = sum(a < b for a, b in zip(order, order[1:])) / len(order)
    assert 0.45 < rising < 0.55


def test_no_key_fills_one_bucket(spark, monkeypatch):
    placed = []
    monkeypatch.setattr(shards, "materialize", lambda df, name: placed.append(materialize(df, name)) or placed[-1])
    docs = spark.createDataFrame([(None if i % 3 == 0 else i, "same text") for i in range(6000)], "doc_id long, text string")
    rows = shards.shuffled_shards(docs, 4, bucket_bytes=1000).collect()
    assert len({(r["shard"], r["slot"]) for r in rows}) == 6000
    assert max(r["count"] for r in placed[0].groupBy("shard", "_bucket").count().collect()) < 200


def test_one_more_shard_only_takes(docs):
    for r in docs.select(shards.shard_of(docs.doc_id, 16).alias("a"), shards.shard_of(docs.doc_id, 17).alias("b")).collect():
        assert r["b"] in (r["a"], 16)


def test_written_shards_keep_slot_order(spark, docs, scratch_dir):
    shards.write_shards(shards.shuffled_shards(docs, 4), f"{scratch_dir}/shards", 4)
    for shard in range(4):
        slots = [r["slot"] for r in spark.read.parquet(f"{scratch_dir}/shards/shard={shard}").collect()]
        assert slots == list(range(len(slots)))


def test_empty_tables(docs):
    assert shards.shuffled_shards(docs.limit(0)).count() == 0
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_reaches_its_weights(docs):
    wanted = {"big": 1.0, "small": 3.0}
    rows = mixing.mix(docs, wanted, epochs=4).collect()
    size = Counter()
    for r in rows:
        size[r["source"]] += len(r["text"] or "") + 1
    assert set(size) == {"big", "small"}
    assert size["small"] / sum(size.values()) == pytest.approx(0.75, abs=0.03)
    assert rows == mixing.mix(docs, wanted, epochs=4).collect()
    for doc, copies in Counter((r["doc_id"], r["copy"]) for r in rows if r["doc_id"] != 7).items():
        assert copies == 1, doc
    ids = [r["doc_id"] for r in rows]
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6


@pytest.mark.parametrize("mean", [0.3, 5.0, 60.0])
def test_poisson_bounds(spark, mean):
    from pyspark.sql import functions as F
    bounds = spark.range(1).select(mixing.poisson_bounds(F.lit(mean))).first()[0]
    total = 0.0
    for k, bound in enumerate(bounds):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        assert bound == pytest.approx(total, abs=1e-9)
    assert bounds[-1] == pytest.approx(1, abs=1e-9)


def test_high_rates_keep_their_mean(spark):
    docs = spark.createDataFrame([(i, "a" * 9, "few" if i < 20 else "many", "en", "", "") for i in range(4000)], DOCS)
    copies = mixing.mix(docs, {"few": 1.0}, epochs=1).count()
    assert copies == pytest.approx(4000, rel=0.06)  # 20 documents, 200 times each


def test_rollups_follow_changes_and_ignore_replays(spark, docs, scratch_dir):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_rollups.VOCABULARY)
    counted = token_rollups.add_token_counts(docs, vocabulary).cache()
    folder = f"{scratch_dir}/rollup"
    first = token_rollups.signed_changes(None, counted)
    for _ in range(2):
        token_rollups.commit(first, folder, "load")
    whole = {tuple(r[c] for c in token_rollups.GROUP): (r["documents"], r["tokens"])
             for r in token_rollups.totals(spark, folder).collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in counted.collect():
        at = expected[tuple(r[c] for c in token_rollups.GROUP)]
        at[0], at[1] = at[0] + 1, at[1] + r["tokens"]
    assert whole == {k: tuple(v) for k, v in expected.items()}
    small = counted.where("source = 'small'")
    token_rollups.commit(token_rollups.signed_changes(small, small.withColumn("tokens", small.tokens + 1)), folder, "revise")
    token_rollups.commit(token_rollups.signed_changes(counted.where("source = 'big'"), None), folder, "delete")
    after = {r["source"]: (r["documents"], r["tokens"]) for r in token_rollups.totals(spark, folder).collect()}
    n, tokens = next(v for k, v in whole.items() if k[0] == "small")
    assert after["small"] == (n, tokens + n) and "big" not in after
