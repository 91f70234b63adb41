"""Image annotations: species and bird type from file names, splits, dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glassbox.functions import paths


def annotate(manifest: DataFrame, splits: DataFrame) -> DataFrame:
    """One row per manifest image: img_id, img_filename, species, birdtype, split.

    Split rows for unknown images are ignored; images without one get NULL.
    """
    joined = manifest.join(splits.select("img_id", "split"), "img_id", "left")
    sp = paths.species("img_filename")
    return joined.select("img_id", "img_filename", sp.alias("species"),
                         paths.bird_type(sp).alias("birdtype"), "split")


def factorize(df: DataFrame, value_col: str, order_col: str) -> DataFrame:
    """Codes 0..k-1 for distinct non-NULL values in order of first appearance.

    First appearance is the smallest ``order_col``. Output: code, value,
    first order value. The window runs over one row per distinct value.
    """
    firsts = (df.where(F.col(value_col).isNotNull()).groupBy(value_col)
              .agg(F.min(order_col).alias(f"first_{order_col}")))
    w = Window.orderBy(f"first_{order_col}", value_col)
    return firsts.select((F.row_number().over(w) - 1).cast("int").alias("code"), value_col,
                         f"first_{order_col}")


def decode_codes(df: DataFrame, dictionary: DataFrame, value_col: str) -> DataFrame:
    """Attach ``code`` and the dictionary's name for each row's value.

    The dictionary holds one row per distinct value; Spark broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    d = dictionary.select("code", F.col(value_col).alias("_v"), F.col(value_col).alias("name"))
    return df.join(d, df[value_col] == d["_v"], "left").drop("_v")
