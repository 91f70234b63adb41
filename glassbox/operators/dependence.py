"""Partial dependence and individual conditional expectation (ICE) curves.

Each row is rescored with one feature swept over a grid. The grid is small
and bounded (at most ``grid_resolution`` points per feature), so it travels
to executors as a literal array: rows fan out with ``explode`` inside the
scan stage, are scored, and for partial dependence are reduced by a partial
aggregate before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.operators.fanout import spread
from glassbox.operators.quantiles import grouped_exact_quantiles

POINTS = "array<struct<feature:string,grid_index:int,value:double>>"


def _long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                      for f in features])
    return df.select(F.inline(pairs))


def feature_grids(df: DataFrame, features: Sequence[str], grid_resolution: int = 100,
                  percentiles: tuple[float, float] = (0.05, 0.95)) -> dict[str, list[float]]:
    """Grid per feature over its non-NULL values.

    Fewer than ``grid_resolution`` distinct values: those values ascending.
    Otherwise ``grid_resolution`` evenly spaced points between the two
    percentiles (linear interpolation), both ends included.
    """
    # The narrow long projection feeds several small jobs (counts, distinct
    # values, quantile brackets); it is kept rather than rescanned each time.
    long = _long(df, features).where(F.col("value").isNotNull()).persist()
    stats = long.groupBy("feature").agg(F.count_distinct("value").alias("nd"), F.count(F.lit(1)).alias("n"))
    stats = {r["feature"]: (r["nd"], r["n"]) for r in stats.collect()}
    nd = {f: v[0] for f, v in stats.items()}
    small = [f for f in features if nd.get(f, 0) < grid_resolution]
    grids: dict[str, list[float]] = {f: [] for f in features}
    if small:
        # Fewer than grid_resolution values per feature: a bounded collect.
        for r in (long.where(F.col("feature").isin(small)).select("feature", "value")
                  .distinct().collect()):
            grids[r[0]].append(r[1])
        for f in small:
            grids[f].sort()
    large = [f for f in features if f not in small]
    if large:
        qs = grouped_exact_quantiles(long.where(F.col("feature").isin(large)), "feature", "value",
                                     list(percentiles), counts={f: stats[f][1] for f in large})
        for f in large:
            lo, hi = qs[f]
            step = (hi - lo) / (grid_resolution - 1)
            grids[f] = [lo + k * step for k in range(grid_resolution)]
    long.unpersist()
    return grids


def ice_curves(df: DataFrame, scorer, id_col: str, grids: dict[str, list[float]],
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature, grid point): the scorer's class-1 probability
    with that feature set to the grid value, all else as given."""
    points = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(k).alias("grid_index"),
                                F.lit(float(v)).alias("value"))
                       for f, vals in grids.items() for k, v in enumerate(vals)]).cast(POINTS)
    feats = list(scorer.features)
    base = spread(df.select(id_col, *keep, *feats), id_col)
    fan = base.select(id_col, *keep, *feats, F.inline(points))
    swept = fan.select(id_col, *keep, "feature", "grid_index", "value", *[
        F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f).cast("double")).alias(f)
        for f in feats])
    scored = scorer.transform(swept, "response")
    return scored.select(id_col, *keep, "feature", "grid_index", "value", "response")


def partial_dependence(df: DataFrame, scorer, id_col: str, grids: dict[str, list[float]]) -> DataFrame:
    """Mean ICE response per (feature, grid point), with the rows averaged."""
    ice = ice_curves(df, scorer, id_col, grids)
    return ice.groupBy("feature", "grid_index", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("response").alias("response"))
