"""Arrow columns of vectors as numpy arrays, and integer sums over all of them."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def unpacked(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of ``width`` doubles, zeros after their end, and the length of each.

    A vector that is null or holds a null or non-finite component has length -1.
    """
    length = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), length)
    at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
    out = np.zeros((len(column), width))
    out[row[at < width], at[at < width]] = values[at < width]
    length[row[~np.isfinite(values)]] = -1
    length[column.is_null().to_numpy(zero_copy_only=False)] = -1
    return out, length


def lists(values: np.ndarray) -> pa.ListArray:
    """One list for each row of ``values``."""
    edges = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(values.ravel()))


def integer_points(vectors: DataFrame, size: int, scale: int, terms: int, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` and ``point``, the components times ``scale`` rounded down, of each usable vector.

    Vectors that are null, hold null or non-finite components or don't have ``size``
    components are left out. A component so large that the sum of ``terms`` squared gaps
    could leave 64 bits is an error.
    """
    largest = isqrt(2 ** 61 // terms)

    def rounded(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, length = unpacked(batch.column("embedding"), size)
            kept = np.flatnonzero(length == size)
            points = np.floor(values[kept] * scale)
            if np.abs(points).max(initial=0) > largest:
                raise ValueError(f"components must stay within {largest / scale}")
            yield pa.RecordBatch.from_arrays([*(batch.column(name).take(pa.array(kept)) for name in keep), lists(points.astype(np.int32))], names=[*keep, "point"])

    return vectors.select(*keep, "embedding").mapInArrow(rounded, f"{typed(vectors, *keep)}, point array<int>")


def typed(data: DataFrame, *names: str) -> str:
    """The named columns with their types, for a schema."""
    return ", ".join(f"{name} {data.schema[name].dataType.simpleString()}" for name in names)


def points_of(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """The column ``point`` of a batch as rows of 64-bit integers."""
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def group_sums(rows: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum of the rows of each group, and their number as a last column."""
    out = np.zeros((n_groups, rows.shape[1] + 1), np.int64)
    order = np.argsort(group, kind="stable")
    seen, first = np.unique(group[order], return_index=True)
    if len(seen):
        out[seen, :-1] = np.add.reduceat(rows[order], first, axis=0)
        out[seen, -1] = np.diff(np.append(first, len(group)))
    return out


def total_over_tasks(data: DataFrame, of_batch, shape: tuple[int, ...]) -> np.ndarray:
    """Sum over all batches of the integer array that ``of_batch`` makes of each; ``shape`` bounds what is collected."""
    def partial(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            total += of_batch(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total.ravel()[at])], names=["at", "total"])

    out = np.zeros(shape, np.int64)
    for at, total in data.mapInArrow(partial, "at int, total long").groupBy("at").agg(F.sum("total")).collect():
        out.flat[at] = total
    return out
