"""Jobs over preprocessed model inputs: logits, attributions and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.functions.arrays import argmax, as_doubles, product, softmax
from glassbox.operators import gradients
from glassbox.operators.fanout import spread
from glassbox.operators.scorers import CubicTensorScorer
from glassbox.sources.tables import read_table

SHAPE = (8, 8, 3)


def _valid(spark, d) -> DataFrame:
    t = read_table(spark, d, "tensor_inputs")
    return t.where(F.size("input") == product(F.col("shape")))


def softmax_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-class logits and probabilities of every valid input."""
    s = CubicTensorScorer()
    logits = s.logits(as_doubles(F.col("input")))
    return _valid(spark, tables_dir).select("input_id", logits.alias("logits")) \
        .withColumn("probability", softmax(F.col("logits")))


def argmax_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every valid input."""
    s = CubicTensorScorer()
    return _valid(spark, tables_dir).select(
        "input_id", argmax(s.logits(as_doubles(F.col("input")))).alias("prediction"))


def _ig(spark, d, num_steps=50) -> DataFrame:
    t = spread(read_table(spark, d, "tensor_inputs"), "input_id")
    return gradients.integrated_gradients(t, CubicTensorScorer(), "input", "baseline", "target", num_steps)


def integrated_gradients(spark: SparkSession, tables_dir: str, num_steps: int = 50) -> DataFrame:
    """Attribution of every valid input for its target (or predicted) class."""
    ig = _ig(spark, tables_dir, num_steps)
    return ig.select("input_id", "class", F.posexplode("attribution").alias("pos", "attribution"))


def attribution_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pixel attribution: the signed sum over the three channels."""
    h, w, c = SHAPE
    ig = _ig(spark, tables_dir)
    m = ig.select("input_id", F.posexplode(gradients.attribution_map(F.col("attribution"), c))
                  .alias("p", "value"))
    return m.select("input_id", (F.col("p") / w).cast("int").alias("y"), (F.col("p") % w).alias("x"), "value")


def attribution_tails(spark: SparkSession, tables_dir: str, q: float = 0.04) -> DataFrame:
    """Only the extreme tails of each attribution map, as magnitudes."""
    h, w, c = SHAPE
    ig = _ig(spark, tables_dir)
    t = ig.select("input_id", gradients.attribution_tails(
        gradients.attribution_map(F.col("attribution"), c), q).alias("t"))
    return t.select("input_id", "t.lo", "t.hi", F.posexplode("t.out").alias("p", "out")).select(
        "input_id", (F.col("p") / w).cast("int").alias("y"), (F.col("p") % w).alias("x"), "lo", "hi", "out")


def top_attributions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten largest-magnitude attributions per input, with their direction."""
    ig = _ig(spark, tables_dir)
    t = ig.select("input_id", F.posexplode(gradients.top_attributions(F.col("attribution"), k))
                  .alias("r", "e"))
    return t.select("input_id", (F.col("r") + 1).alias("rank"), F.col("e.pos").alias("pos"),
                    F.col("e.value").alias("attribution"),
                    F.when(F.col("e.value") > 0, "supports").otherwise("opposes").alias("direction"))
