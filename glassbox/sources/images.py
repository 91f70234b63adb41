"""Decode image files held as bytes (the ``binaryFile`` layout) to RGB pixels.

The input is any DataFrame with a binary content column, such as
``spark.read.format("binaryFile").load(folder)``. Decoding runs in Arrow
batches on executors; an undecodable file yields ``ok = false`` and NULL
pixels instead of failing the job.
"""

from __future__ import annotations

import struct
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.operators.fanout import spread
from glassbox.session import ship_package

DECODED = "struct<ok:boolean,height:int,width:int,channels:int,data:binary>"


def decode_column(content) -> "F.Column":
    """``struct<ok, height, width, channels, data>`` for a binary PNG column."""
    from glassbox.functions.png import decode_png

    ship_package(SparkSession.active())

    @F.pandas_udf(DECODED)
    def _decode(blobs: pd.Series) -> pd.DataFrame:
        rows = []
        for blob in blobs:
            try:
                if blob is None:
                    raise ValueError("no content")
                h, w, data = decode_png(blob)
                rows.append((True, h, w, 3, data))
            except (ValueError, zlib.error, struct.error):
                rows.append((False, None, None, None, None))
        out = pd.DataFrame(rows, columns=["ok", "height", "width", "channels", "data"])
        for c in ("height", "width", "channels"):
            out[c] = out[c].astype("Int32")
        return out

    col = F.col(content) if isinstance(content, str) else content
    # Otherwise a filter on ``ok`` would be evaluated by decoding every file once more.
    return _decode.asNondeterministic()(col)


def image_scan(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per file: path, ok, height, width, channels and RGB data."""
    d = spread(files.select(path_col, content_col), path_col).select(
        path_col, decode_column(content_col).alias("_d"))
    return d.select(path_col, "_d.ok",
                    *[F.when(F.col("_d.ok"), F.col(f"_d.{c}")).alias(c)
                      for c in ("height", "width", "channels", "data")])
