"""Spread rows over tasks before work that multiplies or dwarfs them.

A scan yields one task per file split, and a Parquet row group cannot be
split, so a small but expensive input (texts to explain, images to decode)
may arrive in one partition. Adaptive execution also merges small shuffle
outputs by bytes, which is right for cheap rows and wrong for rows that each
fan out into hundreds of scored variants. Hash-partitioning on the row key
with an explicit count, which adaptive execution keeps, gives every task a
share of the work before it grows.

The partitioning expression is a hash of the key rather than the key
itself: after a deduplication or aggregation on the same key, Spark would
find the data already partitioned by it and drop the repartition, leaving
the merged (possibly single) partition that adaptive execution produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def work_partitions(df: DataFrame) -> int:
    """At least the session's shuffle partitions and the cluster's cores."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into ``work_partitions`` partitions."""
    return df.repartition(work_partitions(df), F.xxhash64(*keys))


def spread_once(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on the bare ``key``, for rows that are costly to move, such as texts.

    Spark drops this shuffle, and that of a deduplication on ``key``, if ``df`` was spread by
    this function before. So spread first, then deduplicate: each row moves once.
    """
    return df.repartition(work_partitions(df), key)
