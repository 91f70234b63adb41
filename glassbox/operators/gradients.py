"""Integrated gradients and attribution post-processing.

``IG_j = (x_j - b_j) * mean_i grad_j f_c(b + (i / m) (x - b))`` for
``i = 0 .. m``: m + 1 equally weighted points, both ends included. The
path is built and differentiated inside one Arrow batch per task, so the
m + 1 interpolated copies of an input are never materialised as rows or
shuffled. Maps, tails and top-k then work on the attribution array in
place with Spark expressions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassbox.functions.arrays import broadcast_scalar, product
from glassbox.operators.selection import top_k_in_array
from glassbox.session import ship_package


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series])


def integrated_gradients(df: DataFrame, scorer, input_col: str, baseline_col: str | None,
                         target_col: str | None, num_steps: int = 50,
                         shape_col: str | None = "shape") -> DataFrame:
    """Add ``class`` and ``attribution array<double>``; drop invalid rows.

    Valid rows have an input whose length is the product of ``shape`` and a
    baseline of the same length (a NULL baseline means zeros). The explained
    class is ``target_col`` when not NULL, else the predicted class
    (``argmax`` of ``scorer.logits_np``). The scorer's ``gradient_np(points,
    classes)`` is called once per path step for a whole Arrow batch.
    """
    valid = F.lit(True)
    if shape_col:
        valid = F.size(F.col(input_col)) == product(F.col(shape_col))
    if baseline_col:
        valid = valid & (F.col(baseline_col).isNull()
                         | (F.size(F.col(baseline_col)) == F.size(F.col(input_col))))
    ship_package(df.sparkSession)
    m = num_steps
    alphas = np.arange(m + 1, dtype=np.float64) / m

    @F.pandas_udf("struct<class:int,attribution:array<double>>")
    def _ig(x: pd.Series, b: pd.Series, t: pd.Series) -> pd.DataFrame:
        cls = np.zeros(len(x), dtype=np.int64)
        attr = [None] * len(x)
        lengths = x.map(len)
        for d in lengths.unique():
            idx = np.flatnonzero((lengths == d).to_numpy())
            X = _stack(x.iloc[idx])
            B = np.stack([np.zeros(d) if v is None else np.asarray(v, dtype=np.float64)
                          for v in b.iloc[idx]])
            tt = t.iloc[idx]
            pred = np.argmax(scorer.logits_np(X), axis=1)
            c = np.where(tt.isna().to_numpy(), pred, tt.fillna(0).to_numpy()).astype(np.int64)
            total = np.zeros_like(X)
            for a in alphas:
                total += scorer.gradient_np(B + a * (X - B), c)
            A = (X - B) * total / (m + 1)
            cls[idx] = c
            for k, i in enumerate(idx):
                attr[i] = A[k]
        return pd.DataFrame({"class": cls.astype(np.int32), "attribution": attr})

    base = F.col(baseline_col) if baseline_col else F.lit(None).cast("array<float>")
    target = F.col(target_col) if target_col else F.lit(None).cast("int")
    # Otherwise a filter inferred from a later explode would compute every gradient once more.
    out = df.where(valid).withColumn("_ig", _ig.asNondeterministic()(F.col(input_col), base, target))
    return out.select(*df.columns, F.col("_ig.class").alias("class"),
                      F.col("_ig.attribution").alias("attribution"))


def attribution_map(attribution: Column, channels: int = 3) -> Column:
    """Per-pixel signed sum over channels (channel-last layout)."""
    def channel(c):
        return lambda v, i: i % channels == c

    planes = [F.filter(attribution, channel(c)) for c in range(channels)]
    out = planes[0]
    for plane in planes[1:]:
        out = F.zip_with(out, plane, lambda a, b: a + b)
    return out


def linear_quantile(sorted_values: Column, q: float) -> Column:
    """Quantile at position ``q (n - 1)`` of a sorted array, interpolated."""
    n = F.size(sorted_values)
    pos = F.lit(q) * (n - 1)
    k = F.floor(pos).cast("int")
    frac = pos - k
    lo = F.get(sorted_values, k)
    hi = F.coalesce(F.get(sorted_values, k + 1), lo)
    return lo + frac * (hi - lo)


def attribution_tails(values: Column, q: float = 0.04) -> Column:
    """``struct<lo, hi, out>``: zero values strictly inside the q/2..1-q/2 band, then magnitudes."""
    s = F.array_sort(values)
    lo = linear_quantile(s, q / 2)
    hi = linear_quantile(s, 1 - q / 2)
    band = broadcast_scalar(values, F.struct(lo.alias("lo"), hi.alias("hi")))
    out = F.zip_with(values, band, lambda v, b: F.when((v > b["lo"]) & (v < b["hi"]), F.lit(0.0))
                     .otherwise(F.abs(v)))
    return F.struct(lo.alias("lo"), hi.alias("hi"), out.alias("out"))


def top_attributions(values: Column, k: int = 10) -> Column:
    """The k largest-magnitude entries as ``struct<pos, value>``, ties by position."""
    return top_k_in_array(values, k)
