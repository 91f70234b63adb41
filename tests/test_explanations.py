"""Reasons for single decisions, words that drive a scorer, and gradients of images, against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.operators import influence, shapley
from glassbox.operators.scorers import BatchTextScorer, LexiconScorer, RuleScorer, audit_text_scorer
from glassbox.plans import reviews, scores

# Words as runs of letters, digits and underscores; combining marks separate.
WORD = re.compile(r"[^\W]+")


def two_rule_scorer() -> RuleScorer:
    """Two conditions on one feature, and a feature that matters only together with another."""
    return RuleScorer({"high": ("x", lambda v: v > 5), "top": ("x", lambda v: v > 8), "low": ("y", lambda v: v < 0), "odd": ("z", lambda v: v % 2 == 1)},
                      [(("top",), 0.9), (("high", "low"), 0.7), (("low", "odd"), 0.4)], otherwise=0.1)


def test_contributions_equal_brute_force(spark):
    rows = [(k, *values, 1.0) for k, values in enumerate([(9.0, -1.0, 1.0), (6.0, -1.0, 2.0), (6.0, None, 3.0), (1.0, -5.0, 7.0), (None, 3.0, None), (6.0, -1.0, 2.0), (2.0, 1.0, 4.0)])]

    def p(x, y, z):
        x, low = -1 if x is None else x, y is not None and y < 0
        return 0.9 if x > 8 else 0.7 if x > 5 and low else 0.4 if low and z is not None and z % 2 == 1 else 0.1

    def value(own, some):
        return sum(p(*(own[k] if k in some else other[k] for k in (1, 2, 3))) for other in rows) / len(rows)

    df = spark.createDataFrame(rows, "id long, x double, y double, z double, unread double")
    found = {(r.id, r.feature): r for r in shapley.shapley_values(df, two_rule_scorer(), "id", ["x", "y", "z", "unread"]).collect()}
    assert len(found) == 4 * len(rows)
    for row in rows:
        gains = defaultdict(float)
        for order in permutations((1, 2, 3)):
            for k in range(3):
                gains[order[k]] += (value(row, order[:k + 1]) - value(row, order[:k])) / 6
        for k, name in enumerate(("x", "y", "z"), 1):
            assert found[row[0], name].contribution == pytest.approx(gains[k], abs=2e-9)
            assert found[row[0], name].value == row[k]
        assert found[row[0], "unread"].contribution == 0
        own = [found[row[0], f] for f in ("x", "y", "z", "unread")]
        assert sum(r.contribution for r in own) == pytest.approx(p(*row[1:4]) - value(row, ()), abs=1e-8)
        assert [r.feature for r in sorted(own, key=lambda r: r.rank)] == [r.feature for r in sorted(own, key=lambda r: (-r.contribution, r.feature))]


def brute_influence(texts, positive, negative) -> dict:
    def z(text):
        tokens = re.split("[ \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+", text)
        return sum(t in positive for t in tokens) - sum(t in negative for t in tokens)

    found = defaultdict(list)
    for text in texts:
        text = text[:512].lower()
        before = z(text)
        for word in set(WORD.findall(text)):
            after = z(WORD.sub(lambda m, w=word: "" if m.group() == w else m.group(), text))
            found[word].append((1 / (1 + math.exp(-before / 2)) - 1 / (1 + math.exp(-after / 2)), (before > 0) != (after > 0)))
    return {w: (len(v), pytest.approx(sum(e for e, _ in v) / len(v), abs=1e-9), sum(f for _, f in v)) for w, v in found.items()}


def test_word_influence_equals_brute_force_on_a_table(spark, sf0001):
    scorer = audit_text_scorer()
    texts = [r.text for r in reviews.clean_texts(spark.read.parquet(f"{sf0001}/reviews.parquet")).collect()]
    want = brute_influence(texts, scorer.positive, scorer.negative)
    found = {r.word: (r.n_reviews, r.mean_effect, r.flips) for r in reviews.word_influence_job(spark, sf0001).collect()}
    assert found == want
    assert sum(n > 0 for *_, n in found.values()) > 3


def test_word_influence_of_any_scorer(spark):
    texts = ["Good, good day", "not good", "a-b a", "", "...", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    plain = LexiconScorer(["good", "a-b"], ["not"], max_chars=99)
    found = {r.word: (r.n_reviews, r.flips) for r in influence.word_influence(df, plain, "id", "text").collect()}
    # The scorer lists "a-b", which deleting "a" or "b" destroys.
    assert found == {"good": (2, 1), "day": (1, 0), "not": (1, 1), "a": (1, 1), "b": (1, 1)}
    shouts = BatchTextScorer(lambda batch: (["POSITIVE" if "day" in t else "NEGATIVE" for t in batch], [0.75] * len(batch)))
    found = {r.word: (r.mean_effect, r.flips) for r in influence.word_influence(df, shouts, "id", "text").collect()}
    assert found["day"] == (0.5, 1) and found["good"] == (0.0, 0)


def test_slices_add_up(spark, sf001):
    found = scores.weak_slice_audit(spark, sf001).groupBy("model_name", "attributes").agg(F.sum("n").alias("n")).collect()
    totals = {r.model_name: r.n for r in scores.accuracy_by_model(spark, sf001).collect()}
    assert len(found) == 8 * len(totals) and all(r.n == totals[r.model_name] for r in found)


def test_broken_reviews_are_listed(spark, sf001, scratch):
    report = scores.model_upgrade_report(spark, sf001, f"{scratch}/out").where("truth = 'all'").collect()
    listed = {(r.old_model, r.new_model): r["count"] for r in spark.read.parquet(f"{scratch}/out/broken").groupBy("old_model", "new_model").count().collect()}
    assert {(r.old_model, r.new_model): r.broken for r in report if r.broken} == listed
    swapped = {(r.new_model, r.old_model): r.fixed for r in report}
    assert all(r.broken == swapped[r.old_model, r.new_model] and r.agreed + r.fixed + r.broken == r.n for r in report)
