"""A business among its neighbours in the ranking, against the full order."""

from __future__ import annotations

import random

from ratewise.plans.reviews import BUSINESS_STANDING_SQL, business_standing, run_business_standing
from tests.helpers import assert_same_rows, duck


def test_rows_agree_with_the_full_ranking(spark):
    r = random.Random(6)
    rows = [(f"b{r.randrange(30):02}", r.choice([None, 3.0, 4.0])) for _ in range(80)] + [(None, 5.0), ("unrated", None)]
    scores: dict = {}
    for business, stars in rows:
        if business and stars:
            scores.setdefault(business, []).append(stars)
    order = sorted(scores, key=lambda b: (-sum(scores[b]) / len(scores[b]), -len(scores[b]), b))
    table = spark.createDataFrame(rows, "business_id string, stars double")
    for place in (0, 2, len(order) // 2, len(order) - 1):
        got = business_standing(table, order[place], 3).orderBy("rank").collect()
        wanted = range(max(0, place - 3), min(len(order), place + 4))
        assert [(x["rank"], x["business_id"]) for x in got] == [(i + 1, order[i]) for i in wanted]
        assert {x["n_ranked"] for x in got} == {len(order)}
    assert business_standing(table, "unrated").count() == business_standing(table, "nobody").count() == 0


def test_standing_of_the_busiest_business(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(run_business_standing(spark, folder).toPandas(), duck(folder, BUSINESS_STANDING_SQL))
