"""Local surrogate fits for reviews and images in one table.

Each explained row gets a weighted ridge fit of a class probability on its
neighbourhood masks: every clean review for both classes over all of its
distinct words (word-deletion neighbourhood, 100 samples, ridge alpha 1),
and every decodable image for its two most probable classes over 4 x 4
grid segments (500 masked variants, ridge alpha 1). Fits are grouped by
row, so a group holds exactly the neighbourhood size whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.operators import images, surrogate
from glassbox.operators.reviews import clean_texts
from glassbox.operators.scorers import audit_text_scorer
from glassbox.plans.images import segmented_images
from glassbox.sources.tables import read_table

SEED = 33


def text_surrogates(spark: SparkSession, tables_dir: str, num_samples: int = 100) -> DataFrame:
    clean = clean_texts(read_table(spark, tables_dir, "reviews"), max_chars=512)
    return surrogate.text_surrogates(clean, audit_text_scorer(), "review_id", "text", num_samples,
                                     None, 512, SEED, classes="both", alpha=1.0)


def image_surrogates(spark: SparkSession, tables_dir: str, num_samples: int = 500) -> DataFrame:
    seg = segmented_images(spark, tables_dir)
    return surrogate.lime_image(seg, images.BrightPatchClassifier(), "path", num_samples, 2, 0, SEED)


def local_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surrogate coefficients: kind, id, class, feature, weight, intercept, r2."""
    cols = ["class", "feature", "weight", "intercept", "r2"]
    text = text_surrogates(spark, tables_dir).select(
        F.lit("review").alias("kind"), F.col("id").cast("string").alias("id"), *cols)
    image = image_surrogates(spark, tables_dir).select(F.lit("image").alias("kind"), "id", *cols)
    return text.unionByName(image)
