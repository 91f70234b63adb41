"""Compress vectors to short codes: product quantisation in integers.

A vector is cut into parts of equal length, and each part is replaced by the index of the
nearest entry in the codebook of its position.

Distances are compared after a Walsh-Hadamard transform. It only adds and subtracts, keeps
squared distances up to a factor (the padded length), and gathers most of what sets smooth or
constant parts apart in its first coefficients. Squared differences are added in order of
sequency, the number of sign changes. An entry whose sum exceeds the full distance of one
already known can't be the nearest, so most entries drop out after few coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.llm.vectors import group_sums, integer_points, points_of, total_over_tasks, typed
from glassbox.session import fresh_dir, ship_package

BATCH_ROWS = 4096


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, size: int = 64, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, and the codebooks by part, entry and position.

    The codes have ``vec_id``, ``label``, ``codes`` (an entry's index for each part) and ``error``
    (squared distances to the entries, summed). ``vectors`` needs ``vec_id``, ``label`` and
    ``embedding``; other columns are ignored. A vector is usable if it has ``size`` components, all finite. Components are
    multiplied by ``scale`` and rounded down. Codebooks start with the parts of the vectors with the
    smallest ids; if there are fewer vectors than entries, books are shorter. A round assigns every
    part to its nearest entry, ties to the lower index, and moves each entry to the floor of its
    parts' mean; an unused one stays. Repeated rows each count. Rows without an id come first.
    """
    if size % parts:
        raise ValueError("size must be a multiple of parts")
    spark = vectors.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "codes")
    integer_points(vectors, size, scale, terms=padded(size // parts) ** 2, keep=("vec_id", "label")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    first = [row[0] for row in points.orderBy("vec_id", "point").limit(entries).select("point").collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        shared = spark.sparkContext.broadcast(books)
        sums = total_over_tasks(points.select("point"), lambda batch, shared=shared: _part_sums(points_of(batch, size), shared.value), (parts, len(first), size // parts + 1))
        used = np.maximum(sums[..., -1:], 1)
        books = np.where(sums[..., -1:] > 0, sums[..., :-1] // used, books)

    shared = spark.sparkContext.broadcast(books)

    def coded(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(part, book) for part, book in _by_part(points_of(batch, size), shared.value)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.int32)
            edges = np.arange(len(codes) + 1, dtype=np.int32) * np.int32(parts)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.ListArray.from_arrays(pa.array(edges), pa.array(codes.ravel())), pa.array(error)], names=["vec_id", "label", "codes", "error"])

    points.mapInArrow(coded, f"{typed(points, 'vec_id', 'label')}, codes array<int>, error long").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """The codes with ``label_error``, the errors of all rows with the same label summed; null is a label too.

    Spark copies the sums to the codes' tasks if they are small, and splits frequent labels otherwise.
    """
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()


def _by_part(points: np.ndarray, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    width = books.shape[2]
    for k, book in enumerate(books):
        yield points[:, k * width:(k + 1) * width], book


def _part_sums(points: np.ndarray, books: np.ndarray) -> np.ndarray:
    return np.stack([group_sums(part, nearest_entries(part, book)[0], len(book)) for part, book in _by_part(points, books)])


def padded(width: int) -> int:
    """The power of two that parts of this width are padded to."""
    return 1 << max(width - 1, 0).bit_length()


def sequency_transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of zero-padded integer rows, with coefficients by number of sign changes."""
    width = padded(rows.shape[1])
    out = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    signs = np.eye(width, dtype=np.int64)
    half = 1
    while half < width:
        out, signs = (_butterflies(x, half) for x in (out, signs))
        half *= 2
    return out[:, np.argsort((np.diff(signs, axis=0) != 0).sum(axis=0), kind="stable")]


def _butterflies(rows: np.ndarray, half: int) -> np.ndarray:
    pairs = rows.reshape(len(rows), -1, 2, half)
    return np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the entry nearest to each part, the lower one in ties, and its squared distance."""
    found = [_nearest(parts[at:at + BATCH_ROWS], sequency_transform(book)) for at in range(0, len(parts), BATCH_ROWS)]
    return tuple(np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in range(2))


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = sequency_transform(parts)
    first = (rows[:, :1] - entries[:, 0]) ** 2
    likely = rows - entries[first.argmin(axis=1)]
    known = np.einsum("ij,ij->i", likely, likely)
    row, entry = np.nonzero(first <= known[:, None])
    total = first[row, entry]
    for k in range(1, rows.shape[1]):
        total = total + (rows[row, k] - entries[entry, k]) ** 2
        left = total <= known[row]
        row, entry, total = row[left], entry[left], total[left]
    # Pairs are in order of row and entry, and each row has at least one.
    starts = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(total, starts)
    best = np.flatnonzero(total == least[row])
    best = best[np.searchsorted(row[best], np.arange(len(rows)))]
    return entry[best], least // rows.shape[1]
