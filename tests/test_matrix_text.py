"""The strict matrix reader: places are kept, doubtful lines set aside, lines restored."""

from __future__ import annotations

from ratewise.sources import delimited
from ratewise.sources.matrix_text import checked_lines, matrix_ratings, restored_lines


def test_only_exact_lines_are_accepted(spark, scratch_dir):
    lines = ["7 1 0 3", "7 1 0 3", "8 0 0 0", "9 1  3", "9 1 2", "9 1 2 3 4", "9 1 x 3", " 9 1 2 3", "9 1 2 3 ", "",
             None, "9 1 2.0 3", "9 1 2 3\n", "9 1 2 99999999999", "99999999999999999999 1 2 3", "-3 0 -1 5"]
    table = spark.createDataFrame([(x,) for x in lines], "value string")
    got = matrix_ratings(table, scratch_dir + "/rejects", 3)
    assert sorted(map(tuple, got.collect())) == [(-3, 2, -1), (-3, 3, 5), (7, 1, 1), (7, 3, 3)]
    assert sorted(r.value for r in restored_lines(got, 3).collect()) == ["-3 0 -1 5", "7 1 0 3"]
    rejects = {(r.value, r.reason) for r in spark.read.parquet(scratch_dir + "/rejects").collect()}
    assert {v for v, _ in rejects} == set(lines) - {"7 1 0 3", "8 0 0 0", "-3 0 -1 5"}
    assert ("9 1  3", "not a whole number") in rejects and ("9 1 2", "wrong number of values") in rejects
    assert ("9 1 2 99999999999", "number out of range") in rejects
    assert checked_lines(table, 3).where("reason IS NULL").count() == 4


def test_missing_values_keep_their_place(spark, scratch_dir):
    rows = [(1, [1.0, None, 3.0]), (2, [None, None]), (3, [4.0])]
    delimited.write_matrix(spark.createDataFrame(rows, "item_id long, features array<double>"), scratch_dir + "/m")
    assert sorted(map(tuple, delimited.read_matrix(spark, scratch_dir + "/m").collect())) == rows
