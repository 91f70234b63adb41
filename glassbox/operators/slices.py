"""Compare models on judged calls: by slice of the data, and one model against another.

A judged call has ``review_id``, ``model_name``, ``label``, ``truth`` and ``score``, once for
each review and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slice_audit(judged: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Accuracy and confidence of each model for every combination of attribute values.

    One row for each subset of ``attributes`` and each combination of its values that occurs;
    ``attributes`` names the subset, and attributes outside it show ``all``. ``deficit`` is the
    model's accuracy over everything minus that of the slice. Calls are first reduced to one row
    per finest slice, which all subsets are then summed from.
    """
    right = F.count_if(F.col("label") == F.col("truth"))
    finest = judged.groupBy("model_name", *attributes).agg(F.count(F.lit(1)).alias("n"), right.alias("n_right"), F.sum("score").alias("confidence"))
    subsets = [[a for k, a in enumerate(attributes) if chosen >> k & 1] for chosen in range(1 << len(attributes))]
    summed = finest.groupingSets([["model_name", *some] for some in subsets], "model_name", *attributes).agg(
        *(F.sum(c).alias(c) for c in ("n", "n_right", "confidence")), *(F.grouping(a).alias(f"without_{a}") for a in attributes))
    named = F.concat_ws(",", *(F.when(F.col(f"without_{a}") == 0, F.lit(a)) for a in attributes))
    accuracy, confidence = F.col("n_right") / F.col("n"), F.col("confidence") / F.col("n")
    shown = summed.select("model_name", named.alias("attributes"), *(F.when(F.col(f"without_{a}") == 1, "all").otherwise(F.col(a)).alias(a) for a in attributes),
                          "n", accuracy.alias("accuracy"), confidence.alias("mean_confidence"), (confidence - accuracy).alias("overconfidence"))
    overall = F.max(F.when(F.col("attributes") == "", F.col("accuracy"))).over(Window.partitionBy("model_name"))
    return shown.withColumn("deficit", overall - F.col("accuracy"))


def model_pairs(judged: DataFrame) -> DataFrame:
    """``old_model``, ``new_model`` and whether each was right, for every review and ordered pair of models that judged it.

    The calls of a review are gathered by one aggregate; there are as many as models.
    """
    call = F.struct("model_name", "label", (F.col("label") == F.col("truth")).alias("right"))
    calls = judged.groupBy("review_id", "truth").agg(F.collect_list(call).alias("calls"))
    pairs = calls.select("review_id", "truth", "calls", F.explode("calls").alias("old")).select("review_id", "truth", "old", F.explode("calls").alias("new"))
    return pairs.where("old.model_name != new.model_name").select(
        F.col("old.model_name").alias("old_model"), F.col("new.model_name").alias("new_model"), "review_id", "truth",
        F.col("old.right").alias("old_right"), F.col("new.right").alias("new_right"), (F.col("old.label") == F.col("new.label")).alias("same"))


def upgrade_report(pairs: DataFrame) -> DataFrame:
    """What replacing the old model by the new one fixes and breaks, by true label and for ``all``."""
    counts = pairs.groupBy("old_model", "new_model", "truth").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("same").alias("agreed"), F.count_if(~F.col("old_right") & F.col("new_right")).alias("fixed"),
        F.count_if(F.col("old_right") & ~F.col("new_right")).alias("broken"), F.count_if("old_right").alias("old"), F.count_if("new_right").alias("new"))
    names = ["n", "agreed", "fixed", "broken", "old", "new"]
    each = counts.groupingSets([["old_model", "new_model", "truth"], ["old_model", "new_model"]], "old_model", "new_model", "truth").agg(*(F.sum(c).alias(c) for c in names))
    return each.select("old_model", "new_model", F.coalesce("truth", F.lit("all")).alias("truth"), *names[:4],
                       (F.col("old") / F.col("n")).alias("old_accuracy"), (F.col("new") / F.col("n")).alias("new_accuracy"))
