"""Shapley values: how much each feature moves a row's score above or below the average.

For a row and a set of features, the value of the set is the mean score of all background
rows after these features were replaced by the row's. A feature's contribution is
its gain in value when it is added, averaged over all orders of adding the features.

Rows that a rule scorer can't tell apart have the same contributions, and background rows
that it can't tell apart the same scores. So both are reduced to outcomes: one aggregate
counts the background per outcome, contributions are worked out once for each outcome that
occurs, and a join hands them to the rows. No row is ever compared with another.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.operators.scorers import RuleScorer


def outcome_contributions(scorer: RuleScorer, background: dict[int, int]) -> dict[int, dict[str, float]]:
    """Contribution of each feature that the scorer reads, for each outcome in ``background``, a count of rows per outcome."""
    features, total = scorer.features, sum(background.values())
    weights = [factorial(k) * factorial(len(features) - k - 1) / factorial(len(features)) for k in range(len(features))]
    sets = [frozenset(some) for k in range(len(features) + 1) for some in combinations(features, k)]
    bits = {some: scorer.outcome_bits(some) for some in sets}
    found = {}
    for own in background:
        value = {some: sum(n * scorer.outcome_probability(own & bits[some] | other & ~bits[some]) for other, n in background.items()) / total for some in sets}
        found[own] = {f: sum(weights[len(some)] * (value[some | {f}] - value[some]) for some in sets if f not in some) for f in features}
    return found


def shapley_values(df: DataFrame, scorer: RuleScorer, id_col: str, features: Sequence[str], places: int = 9) -> DataFrame:
    """``id_col``, ``p``, ``feature``, ``value``, ``contribution`` and ``rank`` for each row and feature.

    All rows of ``df`` are the background. Contributions are rounded to ``places`` decimals;
    ranks go from the largest to the smallest, ties by name. Features that the scorer doesn't
    read get 0. The joined table has a row for each feature and occurring outcome, at most
    two to the number of the scorer's conditions.
    """
    outcomes = df.select(id_col, scorer.probability().alias("p"), scorer.outcome().alias("outcome"), *features)
    background = {r["outcome"]: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    rows = []
    for outcome, found in outcome_contributions(scorer, background).items():
        rounded = {f: round(found.get(f, 0.0), places) + 0.0 for f in features}
        order = sorted(features, key=lambda f: (-rounded[f], f))
        rows += [(outcome, f, rounded[f], order.index(f) + 1) for f in features]
    reasons = df.sparkSession.createDataFrame(rows, "outcome int, feature string, contribution double, rank int")
    values = F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features)))
    return (outcomes.select(id_col, "p", "outcome", values).join(F.broadcast(reasons), ["outcome", "feature"])
            .select(id_col, "p", "feature", "value", "contribution", "rank"))
