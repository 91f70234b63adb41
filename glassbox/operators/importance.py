"""Permutation importance: the metric drop when one feature is shuffled.

For each repeat a keyed hash puts all rows in a random order, and each row takes the
feature values of the next one; the last takes those of the first. So every column keeps
its exact values, and no row keeps its own. The order is cut into ranges that are sorted
in different tasks. Each range's last row takes its values from the first row of the next
range, so the number of ranges changes nothing in the result.

Only features that the scorer reads travel; the importance of the others is exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glassbox.functions.hashing import keyed_hash
from glassbox.operators.fanout import spread


def _metric_columns(pred, label):
    correct = F.coalesce(pred == label, F.lit(False))
    pos = label == 1
    return [F.count(F.lit(1)).alias("n"), F.count_if(correct).alias("n_correct"),
            F.count_if(pos).alias("positives"), F.count_if(pos & (pred == 1)).alias("tp")]


def _metric_value(metric: str, row) -> float:
    if metric == "accuracy":
        return row["n_correct"] / row["n"] if row["n"] else float("nan")
    if metric == "recall":
        return row["tp"] / row["positives"] if row["positives"] else 0.0
    raise ValueError(metric)


def _metric_expr(metric: str):
    if metric == "accuracy":
        return F.col("n_correct") / F.col("n")
    if metric == "recall":
        return F.coalesce(F.try_divide(F.col("tp"), F.col("positives")), F.lit(0.0))
    raise ValueError(metric)


def permutation_importance(df: DataFrame, scorer, id_col: str, label_col: str,
                           features: Sequence[str], metrics: Sequence[str] = ("accuracy", "recall"),
                           n_repeats: int = 30, seed: int = 33, range_bits: int = 10) -> DataFrame:
    """Mean and population std over repeats of ``metric(original) - metric(permuted)``.

    Rows with a NULL label are left out. The model is not refitted and
    negative drops are kept. Each repeat is sorted in ``2 ** range_bits`` ranges.
    Output: metric, feature, mean, std, n_repeats; no rows without labelled rows.
    """
    read = [f for f in features if f in scorer.features]
    labelled = df.where(F.col(label_col).isNotNull()).select(id_col, label_col, *scorer.features)
    base = scorer.transform(labelled).select(
        *_metric_columns(scorer.prediction(F.col("p")), F.col(label_col))).collect()[0]
    original = {m: _metric_value(m, base) for m in metrics}

    unread = [(m, f, 0.0, 0.0, n_repeats) for m in metrics for f in features if f not in read and base["n"]]
    zeros = df.sparkSession.createDataFrame(unread, "metric string, feature string, mean double, std double, n_repeats int")
    if not read:
        return zeros

    fan = _with_donors(labelled, id_col, read, n_repeats, seed, range_bits).withColumn(
        "feature", F.explode(F.array(*map(F.lit, read))))
    swapped = fan.withColumns({f: F.when(F.col("feature") == f, F.col(f"_donor.{f}")).otherwise(F.col(f)) for f in read})
    per_repeat = scorer.transform(swapped.drop("_donor")).groupBy("feature", "_r").agg(
        *_metric_columns(scorer.prediction(F.col("p")), F.col(label_col)))
    drops = per_repeat.select("feature", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), (F.lit(original[m]) - _metric_expr(m)).alias("drop"))
        for m in metrics])))
    return drops.groupBy("metric", "feature").agg(
        F.avg("drop").alias("mean"), F.stddev_pop("drop").alias("std"),
        F.count(F.lit(1)).cast("int").alias("n_repeats")).unionByName(zeros)


def _with_donors(rows: DataFrame, id_col: str, features: Sequence[str], n_repeats: int, seed: int,
                 range_bits: int) -> DataFrame:
    """Each row once per repeat ``_r``, with the features of the next row of that repeat's order as ``_donor``."""
    repeats = spread(rows, id_col).select("*", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))).alias("_r"))
    repeats = (repeats.withColumn("_at", keyed_hash(seed, "perm", F.col("_r"), F.col(id_col)))
               .withColumn("_range", F.shiftright("_at", 52 - range_bits)))
    values = F.struct(*features)
    firsts = repeats.groupBy("_r", "_range").agg(F.min_by(values, F.struct("_at", id_col)).alias("_first"))
    # These windows see one row for each range.
    of_repeat = Window.partitionBy("_r").orderBy("_range")
    firsts = firsts.select("_r", "_range", F.coalesce(
        F.lead("_first").over(of_repeat),
        F.first("_first").over(of_repeat)).alias("_next"))
    following = F.lead(values).over(Window.partitionBy("_r", "_range").orderBy("_at", id_col))
    # At most one row for each range of each repeat, however many rows there are.
    return (repeats.withColumn("_donor", following).join(F.broadcast(firsts), ["_r", "_range"])
            .withColumn("_donor", F.coalesce("_donor", "_next")).drop("_next", "_at", "_range"))


def top_features(importance: DataFrame, metric: str = "accuracy", k: int = 4) -> DataFrame:
    """The k features of largest mean drop for ``metric``; ties by name."""
    rows = importance.where(F.col("metric") == metric)
    # One row per feature: the window sees a small table.
    w = Window.orderBy(F.desc("mean"), F.asc("feature"))
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("rank", "feature", "mean")
