"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task. ``salted_lookup_join``
deals the rows of each key over ``SALTS`` tasks and copies the narrow lookup rows
as often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_lookup_join(big: DataFrame, lookup: DataFrame, key: str, salt_col: str, how: str = "left") -> DataFrame:
    """Join ``big`` to ``lookup`` (unique on ``key``) with every key spread out.

    Rows of ``big`` get a salt from the hash of ``salt_col``. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(SALTS)).cast("int"))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")
