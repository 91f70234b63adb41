"""Surrogates and drift of logged scores, models loaded by workers, and photo folders, against plain versions."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from glassbox.operators import drift
from glassbox.operators.linear import linear_surrogate
from glassbox.operators.scorers import LoadedTextScorer
from glassbox.plans import scores


@pytest.mark.parametrize("weighted", [False, True])
def test_surrogate_equals_least_squares(spark, weighted):
    random, names = np.random.default_rng(3), ["a", "b", "c", "every", "none"]
    has = random.random((80, 5)) < [0.5, 0.3, 0.1, 2, -1]
    y, w = random.random(80), random.random(80) + 0.5 if weighted else np.ones(80)
    rows = [("m", [n for n, h in zip(names, row, strict=True) if h], float(t), float(v)) for row, t, v in zip(has, y, w, strict=True)]
    df = spark.createDataFrame([*rows, ("flat", ["a"], 0.5, 1.0), ("flat", [], 0.5, 1.0), ("m", ["a"], None, 1.0)], "g string, held array<string>, y double, w double")
    found = {(r.g, r.feature): r for r in linear_surrogate(df, "g", "held", "y", names, "w" if weighted else None).collect()}
    # Ridge regression as least squares: one more row for each penalised weight.
    x = np.vstack([np.c_[np.ones(80), has] * np.sqrt(w)[:, None], np.c_[np.zeros(5), np.eye(5)]])
    want = np.linalg.lstsq(x, np.r_[y * np.sqrt(w), np.zeros(5)], rcond=None)[0]
    missed = (w * (y - np.c_[np.ones(80), has] @ want) ** 2).sum() / (w * (y - np.average(y, weights=w)) ** 2).sum()
    for k, name in enumerate(names):
        r = found["m", name]
        assert (r.n, r.weight, r.intercept, r.r2) == (has[:, k].sum(), pytest.approx(want[k + 1], abs=1e-8), pytest.approx(want[0]), pytest.approx(1 - missed))
    assert found["flat", "a"].weight == 0 and found["flat", "a"].r2 is None


def test_drift_equals_brute_force(spark):
    random = np.random.default_rng(4)
    rows = [("m", f"2024-0{1 + k % 3}", float(np.round(random.beta(2 + k % 3, 2), 2 + k % 2))) for k in range(400)] + [("one", "2024-05", 1.0), ("one", "2024-06", 0.0)]
    values = defaultdict(list)
    for group, month, x in rows:
        values[group, month].append(x)

    def gap(a, b):
        return max(abs(np.mean(np.array(a) <= x) - np.mean(np.array(b) <= x)) for x in [*a, *b])

    first = {"m": "2024-01", "one": "2024-05"}
    found = {(r.g, r.month): (r.distance, r.n_first) for r in drift.distance_to_first(spark.createDataFrame(rows, "g string, month string, p double"), "g", "month", "p").collect()}
    assert found == {(g, m): (pytest.approx(gap(v, values[g, first[g]])), len(values[g, first[g]])) for (g, m), v in values.items()}
    assert found["one", "2024-06"][0] == 1


def test_log_jobs_have_a_row_for_each_model(spark, sf001):
    models = {r.model_name: r.n for r in scores.accuracy_by_model(spark, sf001).collect()}
    weights = scores.logged_model_surrogate_job(spark, sf001).collect()
    assert {r.model_name for r in weights} == set(models) and len(weights) % len(models) == 0
    assert all(r.weight == 0 for r in weights if r.n_reviews == 0) and any(r.weight for r in weights)
    months = scores.model_drift_job(spark, sf001).collect()
    for model in models:
        own = sorted((r for r in months if r.model_name == model), key=lambda r: r.month)
        assert own[0].distance == 0 and not own[0].drifted and all(0 <= r.distance <= 1 for r in own)


def test_a_worker_loads_its_model_once(spark, scratch):
    def load():
        open(os.path.join(scratch, f"{os.getpid()}-{os.urandom(4).hex()}"), "w").close()
        return lambda texts: [0.9 if "good" in t else 0.2 for t in texts]

    rows = [(k, ["good", "so so", None][k % 3]) for k in range(900)]
    scorer = LoadedTextScorer(load, batch_size=8)
    found = spark.createDataFrame(rows, "id long, text string").repartition(6).select("text", scorer.score("text").alias("s")).select("text", "s.*").collect()
    assert {(r.text, r.label, r.confidence, r.p_positive) for r in found} == {("good", "POSITIVE", 0.9, 0.9), ("so so", "NEGATIVE", 0.8, 0.2), (None, None, None, None)}
    workers = [name.split("-")[0] for name in os.listdir(scratch)]
    assert workers and len(workers) == len(set(workers))
