"""Column expressions on the words of a text. White space is 0x20 and 0x09 to 0x0D."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """All words, in order; an empty array if there are none."""
    bare = F.btrim(text, F.lit(WHITE))
    return F.when(F.length(bare) > 0, F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def count_of(text: Column, letters: str) -> Column:
    """How many characters of ``text`` are in ``letters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, letters, ""))).cast("long")
