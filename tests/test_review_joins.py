"""Skewed joins, shuffles of texts, long rule lists, and image segments on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from glassbox.operators.joins import salted_lookup_join
from glassbox.plans import reviews


def test_one_dominant_key_joins_like_any_other(spark):
    calls = spark.range(5000).selectExpr("id as score_id", "if(id < 4900, 1, id) as review_id")
    truth = spark.createDataFrame([(1, "a"), (4950, "b")], "review_id long, truth string")
    found = salted_lookup_join(calls, truth, "review_id", "score_id")
    assert found.count() == 5000
    assert {r.truth: r["count"] for r in found.groupBy("truth").count().collect()} == {"a": 4900, "b": 1, None: 99}


@pytest.mark.parametrize("job", [reviews.lime_text, reviews.text_neighbourhood, reviews.typo_robustness])
def test_each_text_is_shuffled_once(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(review_id") == 1 and plan.count("Exchange hashpartitioning") == 1
