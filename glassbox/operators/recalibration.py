"""Isotonic recalibration: what a classifier's confidence has been worth, as a function that never falls.

Of all such functions, the one with the least squared error is found by pooling neighbouring
scores whose shares of right answers are in the wrong order. Pooling may begin anywhere, so
each task pools a range of sorted scores, and only the steps that are left meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.session import ship_package

STEP = ["lo", "hi", "n", "hits", "total"]
CELLS = 1024


def pool(steps: list[tuple], more: Iterable[tuple]) -> None:
    """Append steps ``(lo, hi, n, hits, total)`` of higher scores, pooled until the share of hits rises strictly.

    Counts are whole numbers, so shares are compared exactly.
    """
    for lo, hi, n, hits, total in more:
        while steps and steps[-1][3] * n >= hits * steps[-1][2]:
            lo, _, *below = steps.pop()
            n, hits, total = n + below[0], hits + below[1], total + below[2]
        steps.append((lo, hi, n, hits, total))


def isotonic_steps(df: DataFrame, group_col: str, score_col: str, correct_col: str) -> DataFrame:
    """``group_col``, ``step``, ``lo``, ``hi``, ``n``, ``mean_score`` and ``accuracy`` for each step of each group.

    ``correct_col`` is boolean. ``accuracy`` is the share of correct rows with scores from ``lo`` to
    ``hi`` and rises from step to step, which are numbered from 0. Rows without a score are left out.
    """
    ship_package(df.sparkSession)
    group_type = df.schema[group_col].dataType.simpleString()
    schema = f"{group_col} {group_type}, lo double, hi double, n long, hits long, total double"
    x = F.col(score_col).cast("double")
    counts = df.where(x.isNotNull()).groupBy(group_col, x.alias("lo")).agg(F.count(F.lit(1)).alias("n"), F.count_if(correct_col).alias("hits"))
    rows = counts.select(group_col, "lo", F.col("lo").alias("hi"), "n", "hits", (F.col("lo") * F.col("n")).alias("total"))

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (row for batch in batches for row in zip(*(batch[c].tolist() for c in [group_col, *STEP]), strict=True))
        for group, part in groupby(every, key=lambda row: row[0]):
            steps: list[tuple] = []
            pool(steps, (row[1:] for row in part))
            yield pd.DataFrame([(group, *step) for step in steps], columns=[group_col, *STEP])

    def pool_group(key, part: pd.DataFrame) -> pd.DataFrame:
        steps: list[tuple] = []
        pool(steps, sorted(zip(*(part[c].tolist() for c in STEP), strict=True)))
        return pd.DataFrame([(key[0], k, lo, hi, n, total / n, hits / n) for k, (lo, hi, n, hits, total) in enumerate(steps)],
                            columns=[group_col, "step", "lo", "hi", "n", "mean_score", "accuracy"])

    ranges = rows.repartitionByRange(group_col, "lo").sortWithinPartitions(group_col, "lo").mapInPandas(pool_range, schema)
    return ranges.groupBy(group_col).applyInPandas(
        pool_group, f"{group_col} {group_type}, step int, lo double, hi double, n long, mean_score double, accuracy double")


def corrected(df: DataFrame, steps: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """The rows of ``df`` with ``corrected``, the accuracy of the step that holds their score.

    Scores are between 0 and 1. Steps are joined by the cells of a grid that they touch, so
    a row meets only the steps near its score.
    """
    cell = F.floor(F.col(score_col) * CELLS)
    touched = F.explode(F.sequence(F.floor(F.col("lo") * CELLS), F.floor(F.col("hi") * CELLS)))
    near = steps.select(F.col(group_col).alias("step_group"), "lo", "hi", F.col("accuracy").alias("corrected"), touched.alias("step_cell"))
    same = F.col(group_col).eqNullSafe(F.col("step_group")) & (cell == F.col("step_cell")) & F.col(score_col).between(F.col("lo"), F.col("hi"))
    return df.join(near, same).drop("step_group", "step_cell", "lo", "hi")
