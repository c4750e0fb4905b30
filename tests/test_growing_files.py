"""Review files that grow between batches, against the same files read whole."""

from __future__ import annotations

import os
import random

import pytest

from ratewise.plans.text_jobs import load_review_text, review_text_rejects
from ratewise.sources.tables import SCHEMAS
from ratewise.streaming import growing_files
from ratewise.streaming.changelog import path_stream
from ratewise.streaming.growing_files import follow_review_text, followed_reviews, rejected_text
from tests.helpers import assert_same_rows

LINES = "file string, line_no long, line string"


def last_line(lines: list[str], first: int) -> int:
    """The line that completes the record which begins at line ``first``."""
    text = ""
    for n, line in enumerate(lines[first - 1:], first):
        text += line if line.strip() else ""
        if len(text.rstrip("^").split("^")) == 4:
            return n
    raise AssertionError("no record begins here")


def test_records_appear_when_they_are_complete(spark, scratch_dir):
    r = random.Random(12)
    # Made-up lines, broken on purpose: whole records, pieces of records, blanks and overflows.
    pieces = ["a^b^c^4.0", "a^b^c^4e0", "a^b", "^c", "^5", "", "  ", "x^y^", "^", "a^b^c^word", "1^2^3^4^5", "z"]
    files = {name: [r.choice(pieces) for _ in range(n)] for name, n in (("f", 90), ("g", 37), ("h", 64))}
    files["open"] = ["a^b"] + [""] * 20 + ["^c^"] + [" "] * 10 + ["3"]  # one record over many batches
    size, landing = 16, os.path.join(scratch_dir, "landing")
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "progress")
    assert followed_reviews(spark, out).count() == rejected_text(spark, out).count() == 0
    schema = SCHEMAS["review_lines"]
    for step in range(6):
        rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1) if (n - 1) // size == step]
        spark.createDataFrame(rows, LINES).select(*schema.names).write.parquet(f"{landing}/{step}")
        got = follow_review_text(path_stream(spark, landing + "/*", schema), out, checkpoint)
    whole = spark.createDataFrame([(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)], LINES)
    assert_same_rows(got.drop("batch").toPandas(), load_review_text(whole).toPandas())
    assert_same_rows(rejected_text(spark, out).toPandas(), review_text_rejects(whole).toPandas())
    for row in got.collect():
        assert row["batch"] == (last_line(files[row["file"]], row["line_no"]) - 1) // size
    assert got.where("file = 'open'").first()["batch"] == 2

    count = got.count()  # a restart without new lines changes nothing
    assert follow_review_text(path_stream(spark, landing + "/*", schema), out, checkpoint).count() == count

    spark.createDataFrame([("f", 99, "a^b^c^1")], LINES).select(*schema.names).write.parquet(f"{landing}/gap")
    with pytest.raises(Exception, match="must follow"):
        follow_review_text(path_stream(spark, landing + "/*", schema), out, checkpoint)


def test_lines_are_counted_once_a_batch(spark, scratch_dir, monkeypatch):
    plans, recover = [], growing_files.records.recover_stretches

    def seen(lines, *args):
        plans.append(lines._jdf.queryExecution().optimizedPlan().toString())
        return recover(lines, *args)

    monkeypatch.setattr(growing_files.records, "recover_stretches", seen)
    lines = spark.createDataFrame([("f", 1, "a^b^c^1"), ("f", 2, "d^e")], LINES)
    growing_files._repair(lines, growing_files._state(spark, scratch_dir), scratch_dir, 0)
    assert len(plans) == 1 and "Aggregate" not in plans[0]  # the repair reads its lines several times
    assert [r["fragment"] for r in growing_files._state(spark, scratch_dir).collect()] == ["d^e"]
