"""Headerless, space-separated image lists: ``<img_id> <relative file name>`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glassbox.sources.csv import read_delimited

MANIFEST_SCHEMA = "img_id bigint, img_filename string"


def read_manifest(spark: SparkSession, path: str, schema: str = MANIFEST_SCHEMA, sep: str = " ") -> DataFrame:
    """Read an image list with given column names; the first column is the key."""
    return read_delimited(spark, path, schema, sep)
