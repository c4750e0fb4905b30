"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from ratewise.operators import keyed
from ratewise.plans import keyed_tables as K
from ratewise.plans import reviews as R
from ratewise.plans import text_jobs as TJ
from ratewise.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_region_top_ten_is_bounded_and_pruned(spark, sf001):
    df = R.run_top_rated_in_region(spark, sf001)
    text = formatted(df)
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<business_id:string,stars:double>" in text
    assert "PushedFilters: [IsNotNull(business_id)]" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_hot_business_tail_is_limited_before_the_shuffle(spark, sf001):
    rows = tables.reviews(spark, sf001).select("business_id", "seq", "stars")
    text = plan_of(R.pairwise_tails(rows, 129))
    first_limit = text.rfind("WindowGroupLimit")
    last_exchange = text.rfind("Exchange")
    # the deepest (first executed) group limit sits below the shuffle
    assert first_limit > last_exchange >= 0


def test_ranked_side_is_broadcast(spark, sf001):
    text = plan_of(R.run_top_rated_details_broadcast(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_region_rows_distinct_reuses_join_partitioning(spark, sf001):
    rev, biz = tables.reviews(spark, sf001), tables.businesses(spark, sf001)
    text = formatted(R._region_rows(rev, biz, R.DEFAULT_REGION))
    # one exchange for the review aggregate; the distinct needs no other
    # (the business side is joined by broadcast or by a single exchange)
    assert text.count("Exchange hashpartitioning") <= 2


def test_point_lookup_reads_one_bucket(spark, sf001):
    biz = K.latest_business_records(tables.businesses(spark, sf001)).select(
        "business_id", "full_address", "categories")
    keyed.create_namespace(spark, "plan_checks")
    keyed.save_keyed(biz, "plan_checks.b", ["business_id"], buckets=8)
    with keyed.bucket_pruning(spark):
        text = formatted(keyed.lookup(spark, "plan_checks.b", {"business_id": "x"}))
    keyed.drop_namespace(spark, "plan_checks")
    assert "SelectedBucketsCount: 1 out of 8" in text


def test_rating_lookup_prunes_partitions(spark, sf001):
    rev = tables.reviews(spark, sf001)
    latest = keyed.latest_per_key(rev, ["business_id", "stars"], "seq")
    keyed.create_namespace(spark, "plan_checks2")
    keyed.save_keyed(latest, "plan_checks2.r", ["business_id"], 8, ["stars"])
    text = formatted(keyed.lookup(spark, "plan_checks2.r", {"stars": 4.0}))
    keyed.drop_namespace(spark, "plan_checks2")
    assert "PartitionFilters: [isnotnull(stars" in text


def test_text_loading_stays_in_the_jvm(spark, sf001):
    text = formatted(TJ.load_review_text(tables.review_lines(spark, sf001)))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "MapInPandas" not in text and "FlatMapGroupsInPandas" not in text
