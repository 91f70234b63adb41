"""Review tables: deduplication, validation and truth labels.

Repeated deliveries of a review are exact copies, so one row per
``review_id`` is kept. Callers should project the columns they need first:
deduplicating a narrow projection shuffles far fewer bytes than the full
review text, and partial aggregation removes copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassbox.functions.text import has_content, truncate
from glassbox.operators.fanout import spread_once

LABEL_NAMES = {1: "NEGATIVE", 2: "POSITIVE"}


def truth_label(polarity="polarity", names: dict[int, str] = LABEL_NAMES) -> Column:
    """Map polarity codes to label names; unmapped codes and NULL give NULL."""
    pol = F.col(polarity) if isinstance(polarity, str) else polarity
    mapping = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, pol)


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def is_clean(polarity="polarity", text="text") -> Column:
    """A review fit for evaluation: polarity 1 or 2 and some non-blank text."""
    pol = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.coalesce(pol.isin(1, 2), F.lit(False)) & has_content(text)


def clean_reviews(reviews: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """Distinct, valid reviews with a ``truth`` label.

    ``columns`` are projected before deduplication; ``review_id`` and
    ``truth`` are always present.
    """
    valid = reviews.where(is_clean())
    cols = columns if columns is not None else reviews.columns
    proj = valid.select("review_id", truth_label().alias("truth"),
                        *[c for c in cols if not (isinstance(c, str) and c in ("review_id", "truth"))])
    return distinct_by_key(proj, "review_id")


def clean_texts(reviews: DataFrame, max_chars: int | None = None) -> DataFrame:
    """``review_id``, ``truth`` and ``text`` of each clean review, spread over all tasks for costly work.

    Texts move once: what spreads them by ``review_id`` again costs no shuffle. With
    ``max_chars``, only that many first characters travel.
    """
    text = F.col("text") if max_chars is None else truncate("text", max_chars).alias("text")
    valid = reviews.where(is_clean()).select("review_id", truth_label().alias("truth"), text)
    return distinct_by_key(spread_once(valid, "review_id"), "review_id")
