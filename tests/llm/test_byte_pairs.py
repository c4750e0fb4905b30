"""Byte-pair encoding against the tokenizers library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from ratewise.llm import byte_pairs
from ratewise.llm.byte_pairs import VOCABULARY, BytePairs, add_ids, add_texts, run_byte_pair_encoding

PATH = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
ODD = ["", " ", "a", " a ", "aa", "aaa", "a" * 5000, " " * 3001, "\n" * 77 + "x", "aaaaaaab" * 50, "<|endoftext|>",
       "a <|endoftext|><|endoftext|> b", "<|endoftext", "it's we'll 'tis", "日本語 テスト", "՘a ᲊ b", "é \x85 \x1c ok",
       "½ ² ٣ 3rd", "　x", "🎉🎉 !?", "\x00\x1f", "word " * 100_000]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_same_ids_as_the_library(spark, sf0001, library, monkeypatch):
    r = random.Random(3)
    made = ["".join(r.choice("aab  \n\t'sé1一֋\U0001f389") for _ in range(r.randint(1, 60))) for _ in range(3000)]
    stored = [x["text"] or "" for x in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    with open(PATH, encoding="utf-8") as file:
        vocabulary = BytePairs(file.read())
    texts = ODD + made + stored
    for remembered in (3_000_000, 1000):
        monkeypatch.setattr(byte_pairs, "CACHED_CHARACTERS", remembered)
        rows = vocabulary.encode(texts[:2000]) + vocabulary.encode(texts[2000:])
        for text, ids in zip(texts, rows):
            assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:80])
            assert vocabulary.decode(ids) == text


def test_broken_sequences_decode_as_in_the_library(library):
    with open(PATH, encoding="utf-8") as file:
        vocabulary = BytePairs(file.read())
    r = random.Random(5)
    for _ in range(300):
        ids = [r.choice([r.randrange(50257), r.randrange(256)]) for _ in range(8)]
        assert vocabulary.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None, None])],
                                 "doc_id long, text string, decoded string")
    rows = add_texts(add_ids(docs.repartition(3), PATH), PATH).collect()
    assert len(rows) == len(ODD) + 2 and all(r["decoded"] == (r["text"] or "") for r in rows)
    assert add_texts(add_ids(docs.limit(0), PATH), PATH).count() == 0


def test_query_digests(spark, sf0001, library):
    got = run_byte_pair_encoding(spark, sf0001)
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = got.collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
