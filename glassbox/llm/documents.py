"""Keep or drop documents by keys, the hashes of their id and text, and leave all their columns as they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits in which ``likely_rows`` notes keys, dealt into rows of as many bits as Spark's bitmaps have.
KEY_BITS = 1 << 24
BITMAP_BITS = 1 << 15


def document_keys() -> list[Column]:
    """The keys of a row with ``doc_id`` and ``text``, named ``id_key`` and ``text_key``."""
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def packed(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``row`` beside its keys, so that no column can clash with them."""
    return docs.select(*document_keys(), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))


def without_keys(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys aren't in ``gone``."""
    return packed(docs).join(gone.select("id_key", "text_key").distinct(), ["id_key", "text_key"], "left_anti").select("row.*")


def one_for_each_key(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each pair of keys in ``kept``."""
    rows = packed(docs).join(kept.select("id_key", "text_key").distinct(), ["id_key", "text_key"], "left_semi")
    return rows.dropDuplicates(["id_key", "text_key"]).select("row.*")


def likely_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows whose keys are in ``kept``, and few others, found without a shuffle of ``rows``.

    Each pair of keys in ``kept`` sets one of ``KEY_BITS`` bits, 2 MB in all, which every task gets. An exact join
    should follow. It then moves little more than the rows it needs. The more keys, the more other rows stay.
    """
    bit = F.pmod(F.xxhash64("id_key", "text_key"), F.lit(KEY_BITS))
    place, within = F.floor(bit / BITMAP_BITS), bit % BITMAP_BITS
    noted = kept.groupBy(place.alias("_place")).agg(F.bitmap_construct_agg(within).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (within / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(noted), place == F.col("_place")).where(F.getbit(byte, within % 8) == 1).select(*rows.columns)
