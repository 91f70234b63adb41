"""Which words drive a text scorer across a corpus: delete each word from each text and rescore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.text import WORD_CHARS, truncate
from glassbox.operators.fanout import spread_once


def word_influence(df: DataFrame, scorer, id_col: str, text_col: str, max_chars: int = 512) -> DataFrame:
    """``word``, ``n_reviews``, ``mean_effect`` and ``flips`` for each word that occurs.

    A text's first ``max_chars`` characters, in lower case, are cut into runs of letters, digits
    and underscores, the words, and what separates them. Deleting a word removes each run equal
    to it and leaves the separators. The effect is the probability of POSITIVE before minus
    after; ``flips`` counts texts whose label changes. Each text counts once for a word.

    The scorer must read all that it is given, so it shouldn't cut texts to ``max_chars`` itself:
    lower case can be longer. If it has a method ``reads(word)``, words for which that is false
    aren't rescored. Variants are scored where they are made and only sums per word are shuffled.
    """
    pieces = F.regexp_extract_all(F.lower(truncate(text_col, max_chars)), F.lit(f"[{WORD_CHARS}]+|[^{WORD_CHARS}]+"), F.lit(0))
    cut = spread_once(df.select(id_col, text_col), id_col).select(pieces.alias("pieces"))
    cut = cut.withColumn("before", scorer.score(F.array_join("pieces", "")))
    words = F.array_distinct(F.filter("pieces", lambda piece: piece.rlike(f"^[{WORD_CHARS}]")))
    found = cut.select("pieces", "before", F.explode(words).alias("word"))
    after = scorer.score(F.array_join(F.array_remove("pieces", F.col("word")), ""))
    if hasattr(scorer, "reads"):
        after = F.when(scorer.reads(F.col("word")), after).otherwise(F.col("before"))
    return found.select("word", "before", after.alias("after")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg(F.col("before.p_positive") - F.col("after.p_positive")).alias("mean_effect"),
        F.count_if(F.col("before.label") != F.col("after.label")).alias("flips"))
