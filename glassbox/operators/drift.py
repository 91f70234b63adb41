"""How far a distribution has moved: the largest gap between cumulative shares of a period and the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def distance_to_first(df: DataFrame, group_col: str, period_col: str, value_col: str) -> DataFrame:
    """``group_col``, ``period_col``, ``distance`` and ``n_first`` for each group and period.

    ``distance`` is the largest absolute difference, over all numbers x, between the shares of values
    up to x in the period and in the group's first period, which has ``n_first`` rows. Values
    are between 0 and 1. Equal values are counted first. Running sums are then taken within
    ``BUCKETS`` equal ranges, which start from the sums of the ranges below, so no task has to
    hold a whole period.
    """
    key = [group_col, period_col]
    bucket = F.floor(F.col(value_col) * BUCKETS).cast("int").alias("bucket")
    counts = df.groupBy(*key, F.col(value_col).alias("x"), bucket).agg(F.count(F.lit(1)).alias("n"))
    sizes = df.groupBy(*key).agg(F.count(F.lit(1)).alias("size"))
    first = sizes.groupBy(group_col).agg(F.min(F.struct(period_col, "size")).alias("first"))
    periods = sizes.join(first, group_col).select(*key, "size", F.col("first.size").alias("n_first"), F.col(f"first.{period_col}").alias("first"))

    # The first period's counts stand beside those of every period; there are few periods.
    own = counts.select(*key, "bucket", "x", "n", F.lit(0).cast("long").alias("m"))
    base = counts.join(periods.where(F.col("first") == F.col(period_col)).select(*key), key).drop(period_col).join(periods.select(*key), group_col)
    both = own.unionByName(base.select(*key, "bucket", "x", F.lit(0).cast("long").alias("n"), F.col("n").alias("m")))
    both = both.groupBy(*key, "bucket", "x").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    below = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy(*key, "bucket").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).select(
        *key, "bucket", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in "nm"))
    upto = Window.partitionBy(*key, "bucket").orderBy("x")
    sums = both.select(*key, "bucket", *(F.sum(c).over(upto).alias(c) for c in "nm")).join(starts, [*key, "bucket"]).join(periods, key)
    gap = F.abs((F.col("n") + F.col("n_below")) / F.col("size") - (F.col("m") + F.col("m_below")) / F.col("n_first"))
    return sums.groupBy(*key).agg(F.max(gap).alias("distance"), F.first("n_first").alias("n_first"))
