"""Streaming jobs equal their batch counterparts, across several
micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import datetime
import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewise.plans import reviews as R
from ratewise.plans import text_jobs as TJ
from ratewise.plans.keyed_tables import LATEST_REVIEW_PER_ID_SQL
from ratewise.sources import tables
from ratewise.sources.tables import SCHEMAS
from ratewise.streaming import jobs as J
from ratewise.streaming.changelog import path_stream
from tests.helpers import assert_same_rows, duck


def land(df, landing: str, parts: int, start: int = 0):
    """Write ``df`` as ``parts`` files into ``landing``, shuffled so that
    arrival order is not load order."""
    shuffled = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        chunk = shuffled.where(F.col("_p") == p).drop("_p")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part-{start + p}"))


def land_in_order(df, landing: str, parts: int, start: int = 0):
    """Write ``df`` as ``parts`` files that keep its row (arrival) order."""
    pos = df.withColumn("_i", F.monotonically_increasing_id())
    pos = pos.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1)
    n = pos.count()
    for p in range(parts):
        chunk = pos.where((F.col("_r") * parts / n).cast("int") == p).drop("_i", "_r")
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"part-{start + p}"))


def two_runs(spark, df, name, scratch, job, **kw):
    """Land half the files, run, land the rest, restart from the same
    checkpoint and run again."""
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first, second = df.randomSplit([0.5, 0.5], seed=3)
    land(first, landing, 2, 0)
    job(path_stream(spark, landing + "/*", SCHEMAS[name], 1), out, ckpt, **kw)
    land(second, landing, 2, 2)
    return job(path_stream(spark, landing + "/*", SCHEMAS[name], 1), out, ckpt, **kw)


def test_review_upsert_stream(spark, odd_dir, scratch_dir):
    rev = tables.reviews(spark, odd_dir)
    got = two_runs(spark, rev, "reviews", scratch_dir, J.review_upsert)
    assert_same_rows(got.toPandas(), duck(odd_dir, LATEST_REVIEW_PER_ID_SQL))


def test_running_stats_stream(spark, odd_dir, scratch_dir):
    rev = tables.reviews(spark, odd_dir)
    got = two_runs(spark, rev, "reviews", scratch_dir, J.business_running_stats)
    exp = R.business_rating_profile(rev).select("business_id", "n_rows", "n_reviews", "mean_stars")
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_daily_counts_stream(spark, sf001, scratch_dir):
    # ratings arrive in table order, late rows at most 40 days behind
    rat = tables.ratings(spark, sf001)
    landing = os.path.join(scratch_dir, "landing")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    land_in_order(rat, landing, 4)
    J.daily_rating_counts(path_stream(spark, landing + "/part-[01]", SCHEMAS["ratings"], 1),
                          out, ckpt)
    got = J.daily_rating_counts(path_stream(spark, landing + "/*", SCHEMAS["ratings"], 1),
                                out, ckpt).toPandas()
    exp = duck(sf001, J.DAILY_RATING_COUNTS_SQL)
    exp["day"] = pd.to_datetime(exp["day"]).dt.date
    assert_same_rows(got, exp)


def test_each_day_gets_one_file(spark, scratch_dir):
    day = 86400
    rows = [(user, user % 7, float(user % 5), d * day + user) for user in range(40) for d in range(12)]
    rows += [(1, 1, 4.0, 3 * day), (1, 1, 4.0, 3 * day)]  # repeats count
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    def load(part, name):
        spark.createDataFrame(part, SCHEMAS["ratings"]).write.parquet(f"{landing}/{name}")
        return J.daily_rating_counts(path_stream(spark, landing + "/*", SCHEMAS["ratings"]), out, scratch_dir + "/ckpt")
    load(rows[::2], "a")
    assert {len(files) for folder, _, names in os.walk(f"{out}/pairs") if "day=" in folder
            for files in [[n for n in names if n.endswith(".parquet")]]} == {1}
    got = {r["day"]: (r["n_rows"], r["n_users"], r["mean_rating"]) for r in load(rows[1::2], "b").collect()}
    days = {}
    for user, _, rating, ts in rows:
        days.setdefault(ts // day, []).append((user, rating))
    assert got == {datetime.date(1970, 1, 1) + datetime.timedelta(d): (len(x), len({u for u, _ in x}), sum(r for _, r in x) / len(x))
                   for d, x in days.items()}


def test_top_rated_stream(spark, odd_dir, scratch_dir):
    rev, biz = tables.reviews(spark, odd_dir), tables.businesses(spark, odd_dir)
    landing_r, landing_b = os.path.join(scratch_dir, "r"), os.path.join(scratch_dir, "b")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    land(rev, landing_r, 3)
    land(biz, landing_b, 2)
    got = J.top_rated_in_region_stream(
        path_stream(spark, landing_r + "/*", SCHEMAS["reviews"], 1),
        path_stream(spark, landing_b + "/*", SCHEMAS["businesses"], 1), out, ckpt)
    exp = R.top_rated_in_region(rev, biz)
    assert_same_rows(got.toPandas(), exp.toPandas())


def test_review_text_ingest_stream(spark, sf001, scratch_dir):
    raw = tables.review_lines(spark, sf001)
    # one landing file per text file, so each micro-batch holds whole files
    split = raw.withColumn("file", F.concat("file", F.lit("#"), (F.col("line_no") % 2).cast("string"))
                           ).withColumn("line_no", F.floor((F.col("line_no") + 1) / 2))
    landing = os.path.join(scratch_dir, "landing")
    for i, f in enumerate(sorted(r.file for r in split.select("file").distinct().collect())):
        split.where(F.col("file") == f).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    got = J.ingest_review_text(path_stream(spark, landing + "/*", SCHEMAS["review_lines"], 1),
                               out, ckpt)
    assert_same_rows(got.toPandas(), TJ.load_review_text(split).toPandas())
    rejects = spark.read.parquet(out + "/rejects").select("file", "line_no", "text", "reason")
    assert_same_rows(rejects.toPandas(), TJ.review_text_rejects(split).toPandas())
    # a restart with nothing new changes nothing
    again = J.ingest_review_text(path_stream(spark, landing + "/*", SCHEMAS["review_lines"], 1),
                                 out, ckpt)
    assert again.count() == got.count()
