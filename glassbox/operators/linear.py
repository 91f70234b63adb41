"""Linear surrogates of logged scores: ridge regression on the features that rows hold.

The model behind the scores needn't be there any more. The normal equations are sums over rows,
one for each pair of features that some row holds together, so one aggregate of the whole
table is all that the fit needs. What is then solved has a fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.session import ship_package


def linear_surrogate(df: DataFrame, group_col: str, held_col: str, target_col: str, features: Sequence[str],
                     weight_col: str | None = None, ridge: float = 1.0, places: int = 9) -> DataFrame:
    """``group_col``, ``feature``, ``n``, ``weight``, ``intercept`` and ``r2`` for each group and feature.

    ``held_col`` is an array with the names of the features that a row holds, each once. Per group,
    an intercept ``a`` and weights ``b`` minimise the sum of ``(target - a - sum of b held)^2``, times
    ``weight_col`` if given, plus ``ridge`` times the sum of ``b^2``. ``n`` counts the rows that hold
    the feature. ``r2`` is NULL if all targets are equal. Rows without a target are left out.
    """
    ship_package(df.sparkSession)
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    # The intercept is a feature without a name that every row holds.
    rows = df.where(F.col(target_col).isNotNull()).select(group_col, weight.alias("w"), F.col(target_col).cast("double").alias("y"), F.concat(F.array(F.lit("")), held_col).alias("held"))
    pairs = rows.select("*", F.explode("held").alias("a")).select("*", F.explode("held").alias("b")).where("a <= b")
    sums = pairs.groupBy(group_col, "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"),
        F.sum(F.col("w") * F.col("y") * F.col("y")).alias("wyy"), F.min("y").alias("least"), F.max("y").alias("most"))
    names = list(features)

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        place = {name: k for k, name in enumerate(["", *names])}
        a, b = group["a"].map(place).to_numpy(), group["b"].map(place).to_numpy()
        both = np.zeros((len(place), len(place)))
        both[a, b] = both[b, a] = group["w"]
        n, wy = np.zeros(len(place), np.int64), np.zeros(len(place))
        with_all = a == 0
        n[b[with_all]], wy[b[with_all]] = group["n"][with_all], group["wy"][with_all]
        whole = group[with_all & (b == 0)].iloc[0]
        total, mean, held = both[0, 0], wy[0] / both[0, 0], both[0, 1:]
        centred = both[1:, 1:] - np.outer(held, held) / total
        gain = wy[1:] - held * mean
        found = np.linalg.solve(centred + ridge * np.eye(len(names)), gain)
        spread = whole["wyy"] - total * mean * mean
        missed = spread - 2 * found @ gain + found @ centred @ found
        return pd.DataFrame({group_col: group[group_col].iloc[0], "feature": names, "n": n[1:], "weight": np.round(found, places) + 0.0, "intercept": mean - found @ held / total,
                             "r2": None if whole["least"] == whole["most"] else 1 - missed / spread})

    group_type = df.schema[group_col].dataType.simpleString()
    return sums.groupBy(group_col).applyInPandas(solve, f"{group_col} {group_type}, feature string, n long, weight double, intercept double, r2 double")
