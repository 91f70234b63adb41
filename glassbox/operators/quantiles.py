"""Exact, linearly interpolated quantiles without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
hash map. Here an approximate quantile first brackets each target rank; the
distinct values inside the narrow bracket (about ``4 n / accuracy`` rows,
ties collapsed into counts) are ranked by a window in Spark, and only the
two values at the target ranks and one count below the bracket come back
to the driver.
The result equals the textbook definition: the value at position
``p (n - 1)`` of the sorted column, interpolated between neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000


def grouped_exact_quantiles(long: DataFrame, group: str, value: str, probs: Sequence[float],
                            accuracy: int = ACCURACY, counts: dict | None = None) -> dict:
    """``{group: [quantile per prob]}`` over the non-null values of each group.

    ``long`` has one row per (group, value) observation. The number of groups
    must be small (it is collected). A bracket that misses its target rank
    (possible only through rounding) is doubled and retried. ``counts``, the
    non-null rows per group, saves a pass when the caller already has them.
    """
    data = long.where(F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias("_v"))
    if counts is None:
        counts = {r[0]: r[1] for r in data.groupBy(group).count().collect()}
    if not counts:
        return {}
    delta = 2.0 / accuracy + 2.0 / max(1, min(counts.values()))
    out: dict = {}
    todo = [(g, i) for g in counts for i in range(len(probs))]
    while todo:
        found = _bracketed(data, group, probs, counts, todo, delta, accuracy)
        for key, val in found.items():
            out.setdefault(key[0], [None] * len(probs))[key[1]] = val
        todo = [k for k in todo if k not in found]
        delta *= 2
        if delta > 2:
            raise RuntimeError("quantile brackets did not converge")
    return out


def _bracketed(data: DataFrame, group: str, probs, counts, todo, delta, accuracy) -> dict:
    spark = data.sparkSession
    qs = []
    for p in probs:
        qs += [max(0.0, p - delta), min(1.0, p + delta)]
    approx = {r[0]: r[1] for r in data.groupBy(group).agg(
        F.percentile_approx("_v", qs, accuracy)).collect()}
    brackets = [(g, i, float(approx[g][2 * i]), float(approx[g][2 * i + 1])) for g, i in todo]
    gtype = data.schema[group].dataType.simpleString()
    bdf = spark.createDataFrame(brackets, f"{group} {gtype}, _i int, _lo double, _hi double")
    # One row per (group, probability): a bounded broadcast.
    tagged = data.join(F.broadcast(bdf), group)
    below = {(r[0], r[1]): r[2] for r in tagged.groupBy(group, "_i").agg(
        F.count_if(F.col("_v") < F.col("_lo"))).collect()}
    # Ranks inside each bracket are counted in Spark; only the (at most two)
    # values at ranks k and k + 1 of each quantile reach the driver.
    targets = []
    for g, i in todo:
        k = math.floor(probs[i] * (counts[g] - 1))
        targets.append((g, i, k - below.get((g, i), 0)))
    tdf = spark.createDataFrame(targets, f"{group} {gtype}, _i int, _k long")
    inside = (tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
              .groupBy(group, "_i", "_v").count())
    w = Window.partitionBy(group, "_i").orderBy("_v")
    ranked = inside.withColumn("_cum", F.sum("count").over(w)).join(F.broadcast(tdf), [group, "_i"])
    picked = ranked.where((F.col("_cum") > F.col("_k"))
                          & (F.col("_cum") - F.col("count") <= F.col("_k") + 1))
    values: dict = {}
    for r in picked.select(group, "_i", "_v", "_cum", "_k").collect():
        values.setdefault((r[0], r[1]), []).append((r[2], r[3], r[4]))
    found = {}
    for g, i in todo:
        n, p = counts[g], probs[i]
        pos = p * (n - 1)
        k = math.floor(pos)
        frac = pos - k
        if below.get((g, i), 0) > k:
            continue
        lo_val = hi_val = None
        for v, cum, kk in sorted(values.get((g, i), [])):
            if lo_val is None and cum > kk:
                lo_val = v
            if hi_val is None and cum > kk + 1:
                hi_val = v
        if lo_val is None or (frac > 0 and hi_val is None and k + 1 < n):
            continue
        hi_val = lo_val if hi_val is None else hi_val
        found[(g, i)] = lo_val + frac * (hi_val - lo_val)
    return found
