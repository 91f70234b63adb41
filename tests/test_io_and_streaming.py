"""CSV round trips, PNG decoding, manifests and the streaming scorer on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import struct
import zlib

import numpy as np
import pytest

from glassbox.functions.png import decode_png, encode_png
from glassbox.sources import csv as csv_io
from glassbox.sources.images import image_scan
from glassbox.sources.manifest import read_manifest
from glassbox.streaming.reviews import run_review_scoring

REVIEW_SCHEMA = ("review_id bigint, product_id bigint, polarity int, text string, lang string, "
                 "created_at timestamp, ingested_at timestamp")
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)

# Made-up review texts with quotes, separators, line breaks and blanks.
AWKWARD = [
    (1, 10, 2, 'He said "great", then left.\nNew line, comma', "en", T0, T0),
    (2, 10, 1, "", "de", T0, T0),
    (3, 11, None, None, None, T0, T0),
    (4, 12, 2, "  padded\r\nwith CRLF  ", "EN", T0, T0),
    (5, 12, 1, '""', "fr", T0, T0),
    (6, 13, 2, "tab\there, emoji 😀 and ｆｕｌｌ-width", "es", T0, T0),
]


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    df = spark.createDataFrame(AWKWARD, REVIEW_SCHEMA)
    out = os.path.join(scratch, "reviews-csv")
    csv_io.write_csv(df.repartition(3), out)
    back = csv_io.read_csv(spark, out, REVIEW_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_manifest_reads_headerless_space_separated_lines(spark, scratch):
    path = os.path.join(scratch, "images.txt")
    with open(path, "w") as fh:
        fh.write("1 001.Black_footed_Albatross/Black_Footed_Albatross_1.png\n"
                 "22 Laysan_Albatross/Laysan_Albatross_22.PNG\n")
    got = read_manifest(spark, path).collect()
    assert [tuple(r) for r in got] == [
        (1, "001.Black_footed_Albatross/Black_Footed_Albatross_1.png"),
        (22, "Laysan_Albatross/Laysan_Albatross_22.PNG")]


def test_png_round_trip_and_broken_files(spark):
    rgb = np.arange(5 * 4 * 3, dtype=np.uint8).reshape(5, 4, 3)
    blob = encode_png(rgb)
    h, w, data = decode_png(blob)
    assert (h, w) == (5, 4) and data == rgb.tobytes()
    # Made-up files: one good PNG, one cut in half and one that is not an image at all.
    files = spark.createDataFrame(
        [("a.png", bytearray(blob)), ("cut.png", bytearray(blob[: len(blob) // 2])),
         ("junk.png", bytearray(b"not an image"))], "path string, content binary")
    out = {r["path"]: r for r in image_scan(files).collect()}
    assert out["a.png"]["ok"] and bytes(out["a.png"]["data"]) == rgb.tobytes()
    assert out["a.png"]["channels"] == 3
    assert not out["cut.png"]["ok"] and out["cut.png"]["data"] is None
    assert not out["junk.png"]["ok"]


def grey_alpha_png(pixels: np.ndarray, colour_type: int) -> bytes:
    """A minimal PNG of grey (type 0) or RGBA (type 6) pixels, filter 0 on every row."""

    h, w = pixels.shape[:2]
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(tag, body):
        return struct.pack(">I", len(body)) + tag + body + struct.pack(">I", zlib.crc32(tag + body))

    ihdr = struct.pack(">IIBBBBB", w, h, 8, colour_type, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_grey_repeats_and_rgba_drops_alpha():
    grey = np.array([[0, 128], [255, 7]], dtype=np.uint8)
    h, w, data = decode_png(grey_alpha_png(grey, 0))
    assert data == np.repeat(grey[..., None], 3, axis=2).tobytes()
    rgba = np.arange(2 * 2 * 4, dtype=np.uint8).reshape(2, 2, 4)
    h, w, data = decode_png(grey_alpha_png(rgba, 6))
    assert data == rgba[..., :3].tobytes()


def test_streaming_scores_each_review_once_across_restarts(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, n) for n in ("landing", "sink", "ckpt"))
    first = [(1, 10, 2, "good good", "en", T0, T0), (2, 10, 1, "bad", "en", T0, T0),
             (3, 11, 2, None, "en", T0, T0)]
    # A repeat of review 1 arrives much later, with a second new review and a blank one.
    late = T0 + dt.timedelta(days=90)
    second = [(1, 10, 2, "good good", "en", T0, late), (4, 12, 2, "not perfect", "en", T0, late),
              (5, 12, 2, "   ", "en", T0, late)]
    spark.createDataFrame(first, REVIEW_SCHEMA).write.parquet(landing)
    q = run_review_scoring(spark, landing, sink, ckpt, REVIEW_SCHEMA)
    q.awaitTermination()
    spark.createDataFrame(second, REVIEW_SCHEMA).write.mode("append").parquet(landing)
    q = run_review_scoring(spark, landing, sink, ckpt, REVIEW_SCHEMA)
    q.awaitTermination()
    got = {r["review_id"]: (r["z"], r["label"]) for r in spark.read.parquet(sink).collect()}
    assert spark.read.parquet(sink).count() == 4
    assert got == {1: (2, "POSITIVE"), 2: (-1, "NEGATIVE"), 4: (0, "NEGATIVE"), 5: (0, "NEGATIVE")}


def filtered_row(kind: int, row: bytes, above: bytes, bpp: int) -> bytes:
    """One PNG row under a filter, byte by byte as the PNG specification defines it."""
    out = bytearray([kind])
    for i, value in enumerate(row):
        left, up = (row[i - bpp] if i >= bpp else 0), above[i]
        corner = above[i - bpp] if i >= bpp else 0
        paeth = min((left, up, corner), key=lambda v: abs(left + up - corner - v))
        out.append((value - (0, left, up, (left + up) // 2, paeth)[kind]) % 256)
    return bytes(out)


@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [2, 1, 0], [4, 0, 3, 1, 2]])
def test_png_row_filters(kinds):
    rgb = np.random.default_rng(5).integers(0, 256, (11, 7, 3), dtype=np.uint8)
    rows = [bytes(21), *(r.tobytes() for r in rgb)]
    raw = b"".join(filtered_row(kinds[y % len(kinds)], rows[y + 1], rows[y], 3) for y in range(11))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    blob = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 7, 11, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
    assert decode_png(blob) == (11, 7, rgb.tobytes())
