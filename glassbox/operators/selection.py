"""Per-group selections: top-k, seeded random pick, ranked arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glassbox.functions.hashing import keyed_hash


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per group even when a
    group is huge.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def random_pick_per_group(df: DataFrame, group_cols: list[str], id_col: str, seed: int,
                          keep: list[str]) -> DataFrame:
    """One seeded uniform choice per group, stable across runs and partitionings.

    The row with the smallest keyed hash wins. ``min(struct(hash, ...))`` is
    a partial aggregate, so a large group never lands whole in one task.
    """
    h = keyed_hash(seed, "pick", F.col(id_col))
    packed = F.struct(h.alias("_h"), F.col(id_col).alias("_id"), *[F.col(c) for c in keep])
    picked = df.groupBy(*group_cols).agg(F.min(packed).alias("_p"))
    return picked.select(*group_cols, F.col("_p._id").alias(id_col),
                         *[F.col(f"_p.{c}").alias(c) for c in keep])


def top_k_in_array(values: Column, k: int) -> Column:
    """The k entries of largest magnitude of an array as ``struct<pos, value>``.

    Ties go to the lower position. Sorting inside the row avoids exploding
    and shuffling per-element rows.
    """
    indexed = F.transform(values, lambda v, i: F.struct(
        (-F.abs(v)).alias("key"), i.alias("pos"), v.alias("value")))
    return F.slice(F.transform(F.array_sort(indexed), lambda s: F.struct(
        s["pos"].alias("pos"), s["value"].alias("value"))), 1, k)
