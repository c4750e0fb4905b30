"""An index by value through several merges, against a dictionary and SQL."""

from __future__ import annotations

import glob
import os
import random
import re

from pyspark.sql.classic.dataframe import DataFrame

from ratewise.operators.keyed import latest_per_key
from ratewise.operators.value_index import IndexedTable
from ratewise.plans.review_index import REVIEW_INDEX_UPSERTS_SQL, run_review_index_upserts
from tests.helpers import assert_same_rows, duck


def test_lookups_follow_merges_and_other_parts_keep_their_files(spark, scratch_dir):
    r, schema = random.Random(4), "id string, stars double, seq long"
    shape = spark.createDataFrame([], schema).schema
    table, newest = IndexedTable(spark, scratch_dir, shape, "id", "stars"), {}
    assert table.lookup().count() == table.rows().count() == 0
    batches = [[(f"r{r.randrange(40)}", r.choice([1.0, 2.0, 3.5, None]), r.randrange(100)) for _ in range(30)] for _ in range(2)]
    batches += [[("only", 5.0, 1), (None, 5.0, 1)], [("only", 4.0, 2), ("only", 1.0, 0)], [("only", 5.0, 1)], []]
    batches = [list({(key, seq): (key, stars, seq) for key, stars, seq in rows}.values()) for rows in batches]
    for n, rows in enumerate(batches):
        before = table.parts()
        table.merge(spark.createDataFrame(rows, schema))
        for key, stars, seq in rows:
            if key and (key not in newest or seq > newest[key][1]):
                newest[key] = (stars, seq)
        assert {(x.id, x.stars, x.seq) for x in table.rows().collect()} == {(k, *v) for k, v in newest.items()}
        for value in (1.0, 2.0, 3.5, 4.0, 5.0):
            found = table.lookup([value]).collect()
            assert sorted(x.id for x in found) == sorted(k for k, v in newest.items() if v[0] == value)
        if n >= 2:  # the later batches leave low ratings alone
            assert {v: m for v, m in table.parts().items() if v < 4} == {v: m for v, m in before.items() if v < 4}
            assert not glob.glob(os.path.join(scratch_dir, "index", f"merge={n}", "stars=[123]*"))
    assert table.parts()[5.0] is None


def test_counts_after_each_merge(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(run_review_index_upserts(spark, folder).toPandas(), duck(folder, REVIEW_INDEX_UPSERTS_SQL))


def test_the_last_counts_do_not_depend_on_the_batches(spark, sf0001):
    def last(n):
        return run_review_index_upserts(spark, sf0001, n).where(f"batch = {n - 1}").select("stars", "n_reviews").toPandas()
    assert_same_rows(last(1), last(3))


def test_latest_rows_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1), (1, "a", 2), (None, "d", 9), (3, "e", None)],
                                 "id long, text string, seq long")
    latest = latest_per_key(rows, ["id"])
    assert {tuple(r) for r in latest.collect()} == {(1, "b", 2), (2, "c", 1), (3, "e", None)}
    latest.explain("formatted")
    exchanged = re.search(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out).group(1)
    assert len(exchanged.split(", ")) == 2, exchanged  # the key and one struct


def test_values_that_are_no_numbers_have_one_part(spark, scratch_dir):
    schema, nan = "id string, stars double, seq long", float("nan")
    table = IndexedTable(spark, scratch_dir, spark.createDataFrame([], schema).schema, "id", "stars")
    for rows in ([("a", nan, 1), ("b", nan, 1), ("c", 1.0, 1)], [("a", 1.0, 2), ("d", nan, 2)]):
        table.merge(spark.createDataFrame(rows, schema))
    assert len(table.parts()) == 2
    assert sorted((r.id, str(r.stars)) for r in table.lookup().collect()) == [("a", "1.0"), ("b", "nan"), ("c", "1.0"), ("d", "nan")]


def test_index_parts_are_written_without_another_join(spark, scratch_dir, monkeypatch):
    schema = "id string, stars double, seq long"
    table = IndexedTable(spark, scratch_dir, spark.createDataFrame([], schema).schema, "id", "stars")
    table.merge(spark.createDataFrame([("a", 1.0, 1), ("b", 2.0, 1)], schema))
    joins, join = [], DataFrame.join
    monkeypatch.setattr(DataFrame, "join", lambda *args: joins.append(args[-1]) or join(*args))
    table.merge(spark.createDataFrame([("a", 2.0, 2)], schema))
    assert joins == ["left", "left_anti"]  # what changes, and the rows that stay
    assert table.parts() == {1.0: None, 2.0: 1}
