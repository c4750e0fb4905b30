"""Keyed tables, text round trips and the restartable load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.plans import keyed_tables as K
from ratewise.plans import loads as L
from ratewise.plans import text_jobs as TJ
from ratewise.sources import tables
from tests.helpers import assert_same_rows, duck

SQL_CASES = [
    ("latest_business_records", K.run_latest_business_records, K.LATEST_BUSINESS_RECORDS_SQL),
    ("reviews_keyed_by_user", K.run_reviews_keyed_by_user, K.REVIEWS_KEYED_BY_USER_SQL),
    ("merge_review_batch", K.run_merge_review_batch, K.LATEST_REVIEW_PER_ID_SQL),
    ("reviews_by_rating", K.run_reviews_by_rating, K.REVIEWS_BY_RATING_SQL),
    ("business_change_history", K.run_business_change_history, K.BUSINESS_CHANGE_HISTORY_SQL),
    ("business_review_pages", K.run_business_review_pages, K.BUSINESS_REVIEW_PAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).toPandas(), duck(folder, sql))


@pytest.mark.parametrize("cutoff", [0, 5000, 10 ** 12])
def test_merge_does_not_depend_on_cutoff_and_is_idempotent(spark, sf001, scratch_dir, cutoff):
    rev = tables.reviews(spark, sf001)
    current, batch = K.split_at_cutoff(rev, cutoff)
    once = K.merge_review_batch(current, batch)
    twice = K.merge_review_batch(once, batch)
    expected = duck(sf001, K.LATEST_REVIEW_PER_ID_SQL)
    assert_same_rows(once.toPandas(), expected)
    assert_same_rows(twice.toPandas(), expected)


def test_latest_records_idempotent_and_partition_free(spark, odd_dir):
    biz = tables.businesses(spark, odd_dir)
    once = K.latest_business_records(biz)
    again = K.latest_business_records(once.unionByName(biz.repartition(17)))
    assert_same_rows(again.toPandas(), once.toPandas())


def test_business_by_key_lookup_survives_drop(spark, sf001):
    biz = tables.businesses(spark, sf001)
    probe = K.most_revised_business(biz)
    got = K.business_by_key(spark, biz, probe).collect()
    exp = duck(sf001, f"""SELECT business_id, full_address, categories FROM businesses
        WHERE business_id = '{probe}' ORDER BY seq DESC LIMIT 1""")
    assert [tuple(r) for r in got] == [tuple(x) for x in exp.itertuples(index=False)]
    assert K.business_by_key(spark, biz, "absent id").count() == 0
    assert not [t for t in spark.catalog.listTables() if t.name == "businesses"]


def test_review_text_round_trip_is_lossless(spark, odd_dir, scratch_dir):
    rev = tables.reviews(spark, odd_dir).select("review_id", "user_id", "business_id", "stars")
    back = L.review_text_round_trip(spark, rev, scratch_dir + "/r")
    assert_same_rows(back.toPandas(), rev.toPandas())
    # running it again replaces the earlier output
    again = L.review_text_round_trip(spark, rev, scratch_dir + "/r")
    assert again.count() == rev.count()


def test_movie_text_round_trip(spark, sf001, scratch_dir):
    # made-up titles with separators, colons, quotes and non-ASCII letters
    extra = spark.createDataFrame(
        [(900001, 'Bad :: Title (1990)', 'Drama'), (900002, 'Ends with colon:', 'Drama'),
         (900003, 'Río: "Quoted", Part II (1999)', 'Comedy|Drama')],
        "item_id long, title string, genres string")
    movies = tables.movies(spark, sf001).unionByName(extra)
    back = L.movie_text_round_trip(spark, movies, scratch_dir + "/m", scratch_dir + "/rej")
    ids = {r.item_id for r in back.collect()}
    assert 900001 not in ids and 900002 not in ids and 900003 in ids
    kept = movies.where(~F.col("item_id").isin(900001, 900002))
    assert_same_rows(back.toPandas(), kept.toPandas())
    assert spark.read.parquet(scratch_dir + "/rej").count() == 2


def test_resumable_load_restarts_without_loss_or_duplicates(spark, sf001, scratch_dir):
    raw = tables.review_lines(spark, sf001)
    # three files, each with its own line numbers
    split = raw.withColumn("file", F.concat(F.col("file"), F.lit("#"),
                                            (F.col("line_no") % 3).cast("string"))).withColumn(
        "line_no", F.floor((F.col("line_no") + 2) / 3))
    root = scratch_dir + "/load"
    assert L.load_review_files_once(spark, split, root, max_lines=1) == 1
    # many files fit in one run, however many there are
    assert L.load_review_files_once(spark, split, root + "-other") == 3
    out = L.load_review_files(spark, split, root, max_lines=1)
    expected = TJ.load_review_text(split)
    assert_same_rows(out.toPandas(), expected.toPandas())
    assert L.load_review_files_once(spark, split, root) == 0


def test_resumable_load_redo_after_crash_before_progress(spark, sf001, scratch_dir):
    raw = tables.review_lines(spark, sf001)
    root = scratch_dir + "/crash"
    L.load_review_files_once(spark, raw, root)
    # simulate a crash before the progress log was written: drop the log by
    # pointing a second run at a copy of the records with no progress
    import shutil
    shutil.copytree(root + "/records", root + "2/records")
    out = L.load_review_files(spark, raw, root + "2")
    assert_same_rows(out.toPandas(), TJ.load_review_text(raw).toPandas())


def test_nightly_refresh(spark, sf001, scratch_dir):
    from ratewise.plans import refresh
    out = scratch_dir + "/nightly"
    args = (tables.businesses(spark, sf001), tables.reviews(spark, sf001),
            tables.business_lines(spark, sf001), tables.review_lines(spark, sf001))
    lines = refresh.nightly_review_refresh(spark, *args, out).toPandas()
    assert set(lines.report) == {"top_rated_in_region", "most_reviewed_outside",
                                 "top_rated_details"}
    biz = spark.read.parquet(out + "/businesses")
    assert biz.count() == biz.select("business_id").distinct().count()
    rev = spark.read.parquet(out + "/reviews")
    assert rev.count() == rev.select("review_id").distinct().count()
    # text records are newer: every loaded business record wins for its id
    loaded = TJ.latest_business_records(TJ.load_business_text(args[2])).select(
        "business_id", F.col("full_address").alias("loaded_address"))
    joined = loaded.join(biz, "business_id").where(
        ~F.col("full_address").eqNullSafe(F.col("loaded_address")))
    assert joined.count() == 0
    # running it again with the same text changes nothing
    again = refresh.nightly_review_refresh(spark, *args, scratch_dir + "/nightly2").toPandas()
    assert_same_rows(again, lines)


def test_resumable_load_quarantines_rejects(spark, sf001, scratch_dir):
    raw = tables.review_lines(spark, sf001)
    root = scratch_dir + "/quarantine"
    L.load_review_files(spark, raw, root)
    rejects = spark.read.parquet(root + "/rejects").select("file", "line_no", "text", "reason")
    assert_same_rows(rejects.toPandas(), TJ.review_text_rejects(raw).toPandas())


def test_two_nights_of_text(spark, scratch_dir):
    # made-up exports: the second night updates a review and a business of the first
    def lines(*rows):
        return spark.createDataFrame([("new.csv", i + 1, row) for i, row in enumerate(rows)],
                                     "file string, line_no long, line string")

    from ratewise.plans import refresh
    biz = spark.createDataFrame([("b1", "1 Elm StReno, CA 1", "List()", 7)],
                                "business_id string, full_address string, categories string, seq long")
    rev = spark.createDataFrame([("r1", "u1", "b1", 1.0, 90)],
                                "review_id string, user_id string, business_id string, stars double, seq long")
    first, second = scratch_dir + "/night1", scratch_dir + "/night2"
    refresh.nightly_review_refresh(spark, biz, rev, lines("b2^2 Elm StReno, CA 1^List(A)"),
                                   lines("r2^u1^b2^2.0", "r3^u2^b2^bad"), first)
    report = refresh.nightly_review_refresh(
        spark, spark.read.parquet(first + "/businesses"), spark.read.parquet(first + "/reviews"),
        lines("b2^3 Elm StReno, CA 1^List(B)"), lines("r2^u1^b2^5.0", "r1^u1^b1^3.0"), second)
    got = {r.review_id: (r.stars, r.seq) for r in spark.read.parquet(second + "/reviews").collect()}
    assert {k: v[0] for k, v in got.items()} == {"r1": 3.0, "r2": 5.0}
    assert 91 < got["r2"][1] < got["r1"][1]
    assert "b2\t3 Elm StReno, CA 1\tList(B)\t5.0" in {r.line for r in report.collect()}
    rejected = spark.read.parquet(first + "/review_text").where("not accepted").collect()
    assert [(r.text, r.status) for r in rejected] == [("r3^u2^b2^bad", "bad_number")]


def test_reviews_of_a_business_are_stored_best_first(spark, sf0001):
    from ratewise.operators import keyed
    keyed.create_namespace(spark, "stored_order")
    K.save_rated_reviews(spark, tables.reviews(spark, sf0001), "stored_order.r", "stored_order.i")
    import pandas as pd
    seen = 0
    for file in spark.table("stored_order.r").inputFiles():
        rows = pd.read_parquet(file.removeprefix("file:"))
        for _, stars in rows.groupby("business_id", sort=False).stars:
            assert stars.is_monotonic_decreasing
            seen += len(stars) > 1
    keyed.drop_namespace(spark, "stored_order")
    assert seen > 0
