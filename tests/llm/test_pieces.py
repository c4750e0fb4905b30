"""Piece encoding against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import sentencepiece

from ratewise.llm.pieces import (MODEL, Pieces, _model, add_decoded, add_pieces, add_pieces_and_decoded,
                                  run_piece_encoding)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "   x", " \n \n", "\t", "<0x0A> <s>", "日本語 𝔘é", "x" * 500,
       " " * 700 + "end", "a" + "\n" * 40, "foo \u2581 bar", "e\u0301 \u00a0 ok", "1234567890 " * 9, "\x00\x1f"]


def test_same_pieces_as_the_library(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    r = random.Random(2)
    made = ["".join(r.choice(" eatinsh▁\nérst") for _ in range(r.randint(1, 60))) for _ in range(2000)]
    stored = [x["text"] for x in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts = ODD + made + stored
    pieces = Pieces(_model(PATH))
    for text, ids in zip(texts, pieces.encode(texts)):
        assert ids.tolist() == library.encode(text), repr(text[:80])
        assert pieces.decode(ids.tolist()) == text.replace("\u2581", " ")


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD, None, None])],
                                 "doc_id long, text string, decoded string")
    rows = add_decoded(add_pieces(docs.repartition(3), PATH), PATH).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        assert r["decoded"] == (r["text"] or "").replace("\u2581", " ")
    assert sorted(add_pieces_and_decoded(docs, PATH).collect()) == sorted(rows)
    assert add_decoded(add_pieces(docs.limit(0), PATH), PATH).count() == 0


def test_whole_table_round_trips(spark, sf0001):
    assert run_piece_encoding(spark, sf0001).where("NOT round_trip").count() == 0
