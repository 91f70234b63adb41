"""Recalibration, recourse and the colour classifier on small rows made up for the tests, and on tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from glassbox.operators import recalibration, recourse
from glassbox.operators.scorers import RuleScorer
from glassbox.plans import images, scores


def test_steps_are_the_same_however_scores_are_dealt(spark):
    draw = random.Random(3)
    rows = [(g, draw.randint(0, 60) / 60, draw.random() < 0.5) for g in ("a", None) for _ in range(400)] + [("b", None, True), ("c", 1.0, False)]
    df = spark.createDataFrame(rows, "g string, x double, right boolean")
    found = recalibration.isotonic_steps(df, "g", "x", "right").collect()
    for g in ("a", None, "b", "c"):
        steps: list[tuple] = []
        own = [(x, right) for group, x, right in rows if group == g and x is not None]
        counts = [(x, [right for other, right in own if other == x]) for x in sorted({x for x, _ in own})]
        recalibration.pool(steps, [(x, x, len(hits), sum(hits), x * len(hits)) for x, hits in counts])
        own = sorted((r for r in found if r.g == g), key=lambda r: r.step)
        assert [(r.lo, r.hi, r.n) for r in own] == [s[:3] for s in steps]
        assert all(a.accuracy < b.accuracy for a, b in zip(own, own[1:]))
    steps = spark.createDataFrame(found)
    got = recalibration.corrected(df, steps, "g", "x").collect()
    assert len(got) == len(rows) - 1
    assert sum(r.corrected for r in got) == pytest.approx(sum(r.right for r in got))


def test_recalibrated_log_holds_every_judged_call(spark, sf0001, scratch):
    steps = scores.recalibration_job(spark, sf0001, scratch + "/out")
    calls = spark.read.parquet(scratch + "/out/calls")
    assert calls.count() == steps.agg(F.sum("n")).first()[0] == scores.accuracy_by_model(spark, sf0001).agg(F.sum("n")).first()[0]
    assert calls.columns == ["score_id", "score", "corrected"]


def brute_recourse(rows, own):
    """The smallest cost over all replacements of a and b by values that occur."""
    def risky(a, b):
        return (a is not None and a > 5) or (b is not None and b < 0)

    def cost(k, x, y):
        column = [r[k] for r in rows if r[k] is not None]
        return 0.0 if x == y else abs(sum(v <= y for v in column) - sum(v <= x for v in column)) / len(column)

    choice = [[own[k]] if own[k] is None else sorted({r[k] for r in rows if r[k] is not None}) for k in (1, 2)]
    return min((cost(1, own[1], a) + cost(2, own[2], b) for a in choice[0] for b in choice[1] if not risky(a, b)), default=None)


def test_recourse_equals_brute_force(spark):
    draw = random.Random(5)
    rows = [(k, *(draw.choice([None, *map(float, values)]) for values in (range(12), range(-4, 5)))) for k in range(80)]
    scorer = RuleScorer({"high": ("a", lambda v: v > 5), "negative": ("b", lambda v: v < 0)}, [(("high",), 0.9), (("negative",), 0.8)], otherwise=0.1)
    df = spark.createDataFrame(rows, "id long, a double, b double")
    found = {r.id: r.change for r in recourse.cheapest_changes(df, scorer, "id").collect()}
    assert found.keys() == {k for k, a, b in rows if (a or 0) > 5 or (b or 0) < 0}
    assert {k: c.total_cost for k, c in found.items()} == {k: pytest.approx(brute_recourse(rows, rows[k])) for k in found}
    stuck = recourse.cheapest_changes(df.where("a > 5"), scorer, "id").collect()
    assert stuck and all(r.change is None for r in stuck)


def test_colour_classifier_is_at_the_minimum(spark, sf0001, scratch):
    """At the minimum, the gradient of the penalised loss is zero."""
    scored = images.bird_classifier_job(spark, sf0001, scratch + "/out")
    rows = scored.join(spark.read.parquet(scratch + "/out/colours").select("img_id", "colour"), "img_id").where("train").collect()
    x, y, p = (np.array([r[c] for r in rows], dtype=float) for c in ("colour", "birdtype", "p_land"))
    z = np.log(p / (1 - p))
    fit = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), z, rcond=None)[0]
    assert abs((p - y).mean()) < 1e-6
    assert np.abs(((p - y)[:, None] * x).mean(axis=0) + 2 * 0.001 * fit[1:]).max() < 1e-6
