"""Sampling, splits, permutation and surrogate fits against brute-force versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from glassbox.functions.hashing import keyed_hash, py_keyed_hash
from glassbox.operators import gradients, importance, surrogate


def labelled(spark, n=997):
    # Labels are skewed 1:3 with a few NULLs; ids are sparse.
    rows = [(i * 7 + 3, None if i % 101 == 0 else int(i % 4 == 0), float(i % 13)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, y int, x double")


def test_keyed_hash_is_the_same_in_python_and_spark(spark):
    df = spark.createDataFrame([(i,) for i in (0, 7, 123456789)], "id long")
    got = dict(df.select("id", keyed_hash(33, "split", F.col("id"))).collect())
    assert got == {i: py_keyed_hash(33, "split", i) for i in got}


def test_weighted_ridge_matches_least_squares_on_augmented_system():
    rng = np.random.default_rng(0)
    Z = rng.integers(0, 2, size=(60, 4)).astype(float)
    y = Z @ np.array([0.5, -0.2, 0.0, 0.3]) + rng.normal(0, 0.05, 60)
    w = rng.uniform(0.1, 1.0, 60)
    alpha = 0.7
    beta, intercept, _ = surrogate.weighted_ridge(Z, y, w, alpha)
    sw = np.sqrt(w)
    A = np.vstack([np.hstack([sw[:, None], sw[:, None] * Z]),
                   np.hstack([np.zeros((4, 1)), np.sqrt(alpha) * np.eye(4)])])
    b = np.concatenate([sw * y, np.zeros(4)])
    sol = np.linalg.lstsq(A, b, rcond=None)[0]
    assert np.allclose(intercept, sol[0]) and np.allclose(beta, sol[1:])


class LinearLogit:
    """Two-class scorer with class-1 logit w.x, used to check integrated gradients."""

    def __init__(self, w):
        self.w = np.asarray(w, dtype=float)

    def logits_np(self, X):
        l1 = X @ self.w
        return np.stack([-l1, l1], axis=1)

    def gradient_np(self, X, target):
        sign = np.where(np.asarray(target) == 1, 1.0, -1.0)
        return np.tile(self.w, (len(X), 1)) * sign[:, None]


def test_integrated_gradients_of_a_linear_logit(spark):
    w = [1.0, -2.0, 0.5]
    rows = [(1, [1.0, 1.0, 1.0], None, 1), (2, [2.0, 0.0, -1.0], [1.0, 1.0, 1.0], None),
            (3, [1.0, 2.0, 3.0], [0.0, 0.0], 0)]
    df = spark.createDataFrame(rows, "id long, x array<double>, b array<double>, t int")
    out = gradients.integrated_gradients(df, LinearLogit(w), "x", "b", "t", num_steps=10,
                                         shape_col=None).collect()
    got = {r["id"]: (r["class"], r["attribution"]) for r in out}
    assert got[1][0] == 1 and np.allclose(got[1][1], [1.0, -2.0, 0.5])
    # Row 2 explains its predicted class: logit1 = 2 - 0 - 0.5 > 0.
    assert got[2][0] == 1 and np.allclose(got[2][1], [1.0, 2.0, -1.0])
    # Row 3 has a baseline of the wrong length and is left out.
    assert 3 not in got


def test_exact_quantiles_match_numpy_linear(spark):
    from glassbox.operators.quantiles import grouped_exact_quantiles

    rng = np.random.default_rng(1)
    a = rng.integers(0, 50, 3000).astype(float)          # many ties
    b = np.concatenate([rng.normal(0, 1, 997), [1e9]])   # an extreme outlier
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = grouped_exact_quantiles(df, "g", "v", [0.05, 0.5, 0.95], accuracy=200)
    for g, vals in (("a", a), ("b", b)):
        assert np.allclose(got[g], np.percentile(vals, [5, 50, 95]))


def made_up_applications(spark, n=600):
    rng = np.random.default_rng(8)
    rows = [(i, int(a > 0.6) if i % 50 else None, float(a), float(b)) for i, (a, b) in enumerate(rng.random((n, 2)))]
    return spark.createDataFrame(rows, "id long, risky int, a double, b double")


def test_permutation_is_one_cycle_whatever_the_ranges(spark):
    df = made_up_applications(spark)
    one, many = ({(r["_r"], r["id"]): r["_donor"]["a"] for r in importance._with_donors(df, "id", ["a"], 3, 5, bits).collect()}
                 for bits in (0, 6))
    assert one == many
    values = {r["id"]: r["a"] for r in df.collect()}
    owner = {a: i for i, a in values.items()}
    for repeat in range(3):
        at, steps = owner[one[repeat, 0]], 1
        while at != 0:
            at, steps = owner[one[repeat, at]], steps + 1
        assert steps == len(values)
