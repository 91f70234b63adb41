"""Recourse: the smallest change to a row that turns a rule scorer's decision.

Moving a feature costs the share of the table's values that it passes. A rule scorer sees only
whether its conditions hold, and values with the same answers lie next to each other. The
cheapest new value with other answers is thus the first one on the way there: one
aggregate finds all of them, and no row is compared with another.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glassbox.operators.scorers import RuleScorer
from glassbox.session import fresh_dir


def value_shares(df: DataFrame, features: list[str]) -> DataFrame:
    """``feature``, ``value`` and ``share`` of the feature's non-null values that are ``value`` or less, for each value.

    Different values are sorted into ranges, one for each task. Running sums start from those of the ranges below.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "value-shares")
    long = df.select(F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features))))
    counts = long.where("value is not null").groupBy("feature", "value").count()
    counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    parts = counts.groupBy("feature", "part").agg(F.sum("count").alias("size"))
    whole = Window.partitionBy("feature")
    below = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", F.coalesce(F.sum("size").over(below), F.lit(0)).alias("below"), F.sum("size").over(whole).alias("all"))
    upto = F.sum("count").over(Window.partitionBy("feature", "part").orderBy("value"))
    return counts.withColumn("upto", upto).join(parts, ["feature", "part"]).select("feature", "value", ((F.col("upto") + F.col("below")) / F.col("all")).alias("share"))


def turning_changes(scorer: RuleScorer, outcome: int, answers: dict[str, list[int]]) -> list[dict[str, int]]:
    """Changes after which the scorer says 0: the new answers of each changed feature. No change contains another.

    ``answers`` has, for each feature, the combinations of answers that occur.
    """
    found: list[dict[str, int]] = []
    for k in range(1, len(scorer.features) + 1):
        for some in combinations(sorted(scorer.features), k):
            for new in product(*(answers.get(f, []) for f in some)):
                change = dict(zip(some, new, strict=True))
                after = outcome & ~scorer.outcome_bits(some) | sum(new)
                real = all(outcome & scorer.outcome_bits([f]) != bits for f, bits in change.items())
                if real and scorer.outcome_probability(after) <= scorer.threshold and not any(c.items() <= change.items() for c in found):
                    found.append(change)
    return found


def cheapest_changes(df: DataFrame, scorer: RuleScorer, id_col: str, places: int = 9) -> DataFrame:
    """Each row that the scorer puts in class 1: ``id_col``, ``p`` and ``change``, the cheapest one to class 0.

    ``change`` has ``total_cost`` and ``moves``, a list of ``feature``, ``value``, ``new_value`` and ``cost``; it
    is NULL if no change turns the decision. New values are taken from the table. NULLs are neither changed nor
    set. Costs that are equal after rounding to ``places`` are decided by the names of the features. The
    conditions must be comparisons with limits, so that values with equal answers have no others between them.
    """
    features = scorer.features
    shares = value_shares(df, features)
    answer = F.lit(0)
    for f in features:
        own = scorer.outcome({g: F.col("value") if g == f else F.lit(None).cast("double") for g in features})
        answer = F.when(F.col("feature") == f, own).otherwise(answer)
    place = F.struct("value", "share")
    ends = shares.groupBy("feature", answer.alias("answer")).agg(F.min(place).alias("least"), F.max(place).alias("most")).collect()
    edges = {(r["feature"], r["answer"]): (r["least"], r["most"]) for r in ends}
    answers = {f: sorted(bits for g, bits in edges if g == f) for f in features}

    rows = df.select(id_col, scorer.probability().alias("p"), scorer.outcome().alias("outcome"), *(F.col(f).cast("double").alias(f"value_{k}") for k, f in enumerate(features)))
    rows = rows.where(scorer.prediction(F.col("p")) == 1)
    for k, f in enumerate(features):
        known = shares.where(F.col("feature") == f).select(F.col("value").alias(f"value_{k}"), F.col("share").alias(f"share_{k}"))
        rows = rows.join(known, f"value_{k}", "left")

    def move(feature: str, bits: int) -> Column:
        k, (least, most) = features.index(feature), edges[feature, bits]
        rises = F.col(f"value_{k}") < least["value"]
        cost = F.abs(F.when(rises, least["share"]).otherwise(most["share"]) - F.col(f"share_{k}"))
        return F.struct(F.lit(feature).alias("feature"), F.col(f"value_{k}").alias("value"),
                        F.when(rises, least["value"]).otherwise(most["value"]).alias("new_value"), cost.alias("cost"))

    def option(change: dict[str, int]) -> Column:
        moves = [move(f, bits) for f, bits in change.items()]
        total = sum((m["cost"] for m in moves[1:]), moves[0]["cost"])
        return F.struct(F.round(total, places).alias("rounded"), F.array(*map(F.lit, change)).alias("names"), total.alias("total_cost"), F.array(*moves).alias("moves"))

    best = F.lit(None)
    for outcome in range(1 << len(scorer.conditions)):
        changes = turning_changes(scorer, outcome, answers) if scorer.outcome_probability(outcome) > scorer.threshold else []
        if changes:
            possible = F.filter(F.array(*map(option, changes)), lambda o: o["rounded"].isNotNull())
            best = F.when(F.col("outcome") == outcome, F.array_min(possible)).otherwise(best)
    kind = "struct<rounded: double, names: array<string>, total_cost: double, moves: array<struct<feature: string, value: double, new_value: double, cost: double>>>"
    return rows.select(id_col, "p", best.cast(kind).alias("change"))
