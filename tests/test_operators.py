"""Table operators on small rows built here, including odd ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ratewise.functions.expressions import finite_decimal
from ratewise.operators import filters, joins
from ratewise.operators.aggregates import floor_mean_by
from ratewise.plans.clustering import matrix_points
from ratewise.sources import delimited, tables
from tests.helpers import assert_same_rows

# made-up business and review rows: a duplicated business, a street named
# Stanford, CA inside a Texas address, a review of an unknown business
BUSINESS = [("b1", "1 Elm StPalo Alto, CA 94301", "List(Cafes, Food)"),
            ("b2", "2 Oak WayStanford, CA 94305", "List(Books)"),
            ("b3", "3 Stanford PlazaPalo Alto, CA 94304", "List(Shopping)"),
            ("b4", "4 YMCA RdAustin, TX 78701", "List(Gyms)"),
            ("b5", None, "List(Bars)"),
            ("b1", "1 Elm StPalo Alto, CA 94301", "List(Cafes, Food)")]
REVIEW = [("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 4.0), ("r3", "u1", "b2", 1.0),
          ("r4", "u3", "b4", 3.0), ("r5", "u1", "b9", 5.0), ("r6", "u2", None, 2.0)]


def frames(spark):
    b = spark.createDataFrame(BUSINESS, "business_id string, full_address string, categories string")
    r = spark.createDataFrame(REVIEW, "review_id string, user_id string, business_id string, stars double")
    return b, r


def test_filters(spark):
    b, _ = frames(spark)
    assert filters.filter_contains(b, "full_address", "Stanford").count() == 2
    assert filters.filter_contains(b, "full_address", "stanford").count() == 0
    assert filters.filter_matches(b, "full_address", ".*CA.*").count() == 5
    assert [r.business_id for r in filters.filter_not_matches(b, "full_address", ".*CA.*")
            .collect()] == []
    assert filters.filter_matches(b, "full_address", "CA").count() == 0
    assert filters.filter_equals(b, "business_id", "b1").count() == 2
    blanks = spark.createDataFrame([("a",), ("",), (" \t",), (None,)], "x string")
    assert [r.x for r in filters.drop_empty(blanks, ["x"]).collect()] == ["a"]
    typed = filters.project(spark.createDataFrame([(" 4.5 ",), ("five",)], "s string"),
                            [("s", "stars", "double")], trim=True)
    assert [r.stars for r in typed.collect()] == [4.5, None]


def test_cogroup_then_flatten_equals_inner_join(spark):
    b, r = frames(spark)
    groups = joins.cogroup(b, r, "business_id", ["business_id", "full_address", "categories"],
                           ["review_id", "user_id", "business_id", "stars"], "biz", "rev")
    sizes = {x.business_id: (len(x.biz), len(x.rev)) for x in groups.collect()}
    assert sizes == {"b1": (2, 2), "b2": (1, 1), "b4": (1, 1)}
    flat = joins.flatten_groups(groups, "business_id", "biz", "rev")
    inner = joins.inner_join(b, r, "business_id")
    assert_same_rows(flat.toPandas(), inner.select(*flat.columns).toPandas())


def test_one_per_key_and_lookup_joins(spark):
    b, r = frames(spark)
    b = b.withColumn("seq", F.monotonically_increasing_id())
    one = joins.join_one_per_key(r, b, "business_id", ["seq"])
    assert sorted(x.review_id for x in one.collect()) == ["r1", "r2", "r3", "r4"]
    looked = joins.lookup_join(r, b, "business_id", ["seq"],
                               F.col("full_address").contains("Palo Alto"))
    assert sorted(x.review_id for x in looked.collect()) == ["r1", "r2"]


def test_broadcast_join_checks_size(spark):
    b, r = frames(spark)
    small = joins.broadcast_join(r, b.dropDuplicates(["business_id"]), "business_id")
    big = joins.broadcast_join(r, b.dropDuplicates(["business_id"]), "business_id", max_rows=1)
    # the checked side carries a broadcast hint; beyond the limit it does not
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in big._jdf.queryExecution().analyzed().toString().lower()
    assert_same_rows(small.toPandas(), big.toPandas())
    left = joins.left_join(r, b.dropDuplicates(["business_id"]), "business_id")
    assert left.count() == len(REVIEW)
    assert joins.semi_join(r, b, "business_id").count() == 4


def test_ratings_and_movies_text_round_trip(spark, sf001, scratch_dir):
    ratings = tables.ratings(spark, sf001)
    delimited.write_delimited(ratings, scratch_dir + "/r", sep="::")
    assert_same_rows(delimited.read_ratings(spark, scratch_dir + "/r").toPandas(),
                     ratings.toPandas())
    movies = tables.movies(spark, sf001)
    ok = movies.where(delimited.round_trips(movies, "::"))
    delimited.write_delimited(ok, scratch_dir + "/m", sep="::")
    assert_same_rows(delimited.read_movies(spark, scratch_dir + "/m").toPandas(), ok.toPandas())


def test_matrix_text_round_trip_and_long_form(spark, sf001, scratch_dir):
    matrix = tables.item_user_matrix(spark, sf001).select(
        "item_id", F.col("features").cast("array<double>").alias("features"))
    delimited.write_matrix(matrix, scratch_dir + "/mx")
    back = delimited.read_matrix(spark, scratch_dir + "/mx")
    assert_same_rows(back.toPandas(), matrix.toPandas())
    assert delimited.read_matrix(spark, scratch_dir + "/mx", 100).count() == \
        matrix.where(F.size("features") == 100).count()
    long = delimited.matrix_long(matrix_points(tables.item_user_matrix(spark, sf001)))
    dense = matrix_points(tables.item_user_matrix(spark, sf001)).toPandas()
    assert long.count() == sum(int((np.array(f) != 0).sum()) for f in dense.features)


def test_top_k_after_skips_the_first(spark):
    from pyspark.sql import functions as F

    from ratewise.operators.ranking import top_k_after
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(10)], "id long, v double")
    got = [(r.id, r.rank) for r in top_k_after(df, [F.col("v").desc(), F.col("id")], 3, 1)
           .orderBy("rank").collect()]
    assert got == [(7, 1), (2, 2), (6, 3)]


def test_bags_render_as_json(spark, sf001):
    import json

    from ratewise.plans import reviews as R
    groups = R.business_review_groups(tables.businesses(spark, sf001), tables.reviews(spark, sf001))
    for row in R.bags_as_json(groups).collect():
        assert all(b["business_id"] == row.business_id for b in json.loads(row.reviews))
        assert isinstance(json.loads(row.businesses), list)


def test_full_rank_across_many_partitions(spark):
    import random

    from ratewise.operators.ranking import full_rank
    # made-up scores with many ties, spread over 13 partitions
    rng = random.Random(11)
    rows = [(i, float(rng.randint(0, 20)), rng.randint(0, 3)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, score double, n long").repartition(13)
    got = {r.id: r.rank for r in full_rank(df, [F.col("score").desc(), F.col("n").desc(),
                                                F.col("id").asc()]).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], -r[2], r[0]))
    assert [got[r[0]] for r in expected] == list(range(1, len(rows) + 1))


def test_numbers_of_any_length(spark):
    texts = ["4." + "0" * 400, "1" + "0" * 400, "4", "4e0", "1e999", "NaN", "Infinity", "five", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(finite_decimal(F.col("t"))).collect()] == [4.0, None, 4.0, 4.0] + [None] * 5


def test_whole_star_means_of_huge_values(spark):
    rows = [("a", 99999999999999999999.0), ("a", 99999999999999999999.0), ("b", 4.9), ("b", 3.0), ("b", 4.0), ("c", None)]
    got = {r[0]: r[1] for r in floor_mean_by(spark.createDataFrame(rows, "k string, v double"), "k", "v").collect()}
    assert got == {"a": 1e20, "b": 3.0, "c": None}


def test_details_are_cut_to_the_ranked_rows(spark, sf001):
    movies = tables.movies(spark, sf001).select("item_id", "title")
    ranked = movies.select("item_id").orderBy("item_id").limit(3).union(spark.range(-1, 0).toDF("item_id"))
    got = joins.attach_details(ranked, movies, "item_id")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan
    expected = {r["item_id"]: r["title"] for r in movies.orderBy("item_id").limit(3).collect()} | {-1: None}
    assert {r["item_id"]: r["title"] for r in got.collect()} == expected
