"""The model score log: valid calls, latest call per key, original/variant pairs.

The log is skewed: one review can hold a large share of all calls. Every
operator here therefore reduces with partial (map-side) aggregation before
any shuffle on the review key, so a hot review contributes at most one row
per (model, variant) to the later joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.text import normalise_label

LABELS = ("POSITIVE", "NEGATIVE")
KEY = ["review_id", "model_name", "variant"]


def normalised(calls: DataFrame) -> DataFrame:
    """Replace ``label`` by its trimmed, upper-cased form."""
    return calls.withColumn("label", normalise_label("label"))


def valid_calls(calls: DataFrame) -> DataFrame:
    """Calls with a usable label (POSITIVE or NEGATIVE after normalising) and a score.

    Exact repeats are not removed here; reducers below are insensitive to
    them, and ``distinct_calls`` removes them where counts matter.
    """
    return normalised(calls).where(F.col("label").isin(*LABELS) & F.col("score").isNotNull())


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per ``score_id``; rows equal in ``score_id`` are copies."""
    return calls.dropDuplicates(["score_id"])


def latest_calls(valid: DataFrame, with_counts: bool = False) -> DataFrame:
    """Newest valid call per (review, model, variant); ties go to the larger score_id.

    ``max(struct(scored_at, score_id, ...))`` is a partial aggregate, so hot
    reviews are reduced on the map side. With ``with_counts`` the number of
    distinct valid calls of each group is added as ``n_calls``.
    """
    aggs = [F.max(F.struct("scored_at", "score_id", "label", "score")).alias("c")]
    if with_counts:
        aggs.append(F.count_distinct("score_id").alias("n_calls"))
    out = valid.groupBy(*KEY).agg(*aggs)
    cols = [*KEY, "c.score_id", "c.label", "c.score", "c.scored_at"]
    if with_counts:
        cols.append("n_calls")
    return out.select(*cols)


def latest_by_variant(valid: DataFrame, variants: Sequence[str]) -> DataFrame:
    """One row per review and model, with the newest call of each variant as a struct; NULL where there is none."""
    call = F.struct("scored_at", "score_id", "label", "score")
    return valid.groupBy("review_id", "model_name").agg(*(F.max(F.when(F.col("variant") == v, call)).alias(v) for v in variants))


def paired_predictions(latest: DataFrame, original: str = "original") -> DataFrame:
    """Pair each latest original call with the latest call of every other variant.

    The log is read once: the calls of a review and model, one for each variant, are gathered
    into an array, and the original one is set beside the others.
    """
    call = F.struct((F.col("variant") != original).alias("other"), "variant", "label", "score")
    calls = latest.groupBy("review_id", "model_name").agg(F.array_sort(F.collect_list(call)).alias("calls"))
    pairs = calls.where(~F.col("calls")[0]["other"]).select(
        "review_id", "model_name", F.col("calls")[0].alias("first"), F.explode(F.slice("calls", 2, F.size("calls"))).alias("then"))
    return pairs.select(
        "review_id", "model_name", "then.variant", "first.label", "first.score", F.col("then.label").alias("variant_label"),
        F.col("then.score").alias("variant_score"), (F.col("first.label") != F.col("then.label")).alias("flipped"))


def flip_summary(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Pairs, flips, flip rate and mean absolute confidence shift per group."""
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("flipped").alias("flips"),
        F.avg(F.abs(F.col("score") - F.col("variant_score"))).alias("mean_shift"),
    ).withColumn("flip_rate", F.col("flips") / F.col("n"))
