"""Words of whole Arrow text columns, and hashes of word sequences, in numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to
0x0D, taken unchanged. Each word gets a 64-bit hash, and each sequence of n
consecutive words of one document gets a 64-bit hash of those. Every hash
depends on the words alone, so equal sequences agree across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glassbox.functions.hashing import mix64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)
LEFT, RIGHT = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 8 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2^64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        found = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        found[0] = 1
        _powers[base] = np.cumprod(found, dtype=np.uint64)
    return _powers[base][:n]


def slices(column: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold up to ``max_bytes`` each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at, done = 0, 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield at, to
        at, done = to, int(ends[to - 1])


def text_blocks(batches, text: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a block holds a bounded amount of text."""
    for batch in batches:
        for at, to in slices(batch.column(text), max_bytes):
            yield batch.slice(at, to - at)


class Words:
    """Hashes of all words of a text column; document ``d`` has ``hashes[first[d]:first[d + 1]]``.

    With ``letters``, a word counts as its first bytes only, up to that many, in ASCII lower case.
    """

    def __init__(self, column: pa.Array, letters: int | None = None):
        parts = [_words(column.slice(at, to - at), letters) for at, to in slices(column, SLICE_BYTES)]
        self.hashes = np.concatenate([p[0] for p in parts] or [np.empty(0, np.uint64)])
        self.counts = np.concatenate([p[1] for p in parts] or [np.empty(0, np.int64)])
        self.first = np.concatenate([[0], np.cumsum(self.counts)]).astype(np.int64)
        self.document = np.repeat(np.arange(len(self.counts)), self.counts)

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether they lie in one document."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, bool)
        found, length, piece, size = None, 0, self.hashes, 1
        while True:
            if n & size:
                found = piece if found is None else _joined(found, piece, length)
                length += size
            if length == n:
                break
            piece, size = _joined(piece, piece, size), 2 * size
        inside = np.arange(n, n + total) <= self.first[1:][self.document[:total]]
        return mix64(found[:total]), inside

    def texts(self) -> np.ndarray:
        """Hash of all words of each document; documents without words share theirs."""
        total = len(self.hashes)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * powers(BASE, total), dtype=np.uint64)])
        starts = self.first[:-1]
        shift = np.append(powers(INVERSE, total), np.uint64(0))[starts]
        return mix64((sums[self.first[1:]] - sums[starts]) * shift)

    def shingles(self, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word sequences and where each document's begin, one longer than the documents.

        A document with fewer than ``n`` words has one shingle of all its words; one without words has none.
        """
        hashes, inside = self.sequences(n)
        count = np.maximum(self.counts - n + 1, 0)
        short = np.flatnonzero((self.counts > 0) & (self.counts < n))
        count[short] = 1
        starts = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
        out = np.empty(starts[-1], np.uint64)
        own = np.ones(len(out), bool)
        own[starts[short]] = False
        out[own] = hashes[inside]
        for d in short:
            words = self.hashes[self.first[d]:self.first[d + 1]]
            value = np.uint64(len(words))
            for word in words:
                value = mix64(np.array([value ^ word]))[0]
            out[starts[d]] = value
        return out, starts


def _joined(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    """Hash of each left sequence followed by the right one ``offset`` words on.

    It is mixed, since plain products of both factors would be equal for sequences in another order.
    """
    n = min(len(left), len(right) - offset)
    return mix64(left[:n] * LEFT + right[offset:offset + n] * RIGHT)


def _words(column: pa.Array, letters: int | None) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column.cast(pa.string()), "")
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
    size = int(edges[-1] - edges[0])
    if not size:
        return np.empty(0, np.uint64), np.zeros(len(column), np.int64)
    data = np.frombuffer(data, np.uint8, size, int(edges[0]))
    edges -= edges[0]
    inside = ~WHITE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < size)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if letters:
        data, ends = LOWER[data], np.minimum(ends, begins + letters)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, size), out=sums[1:])
    hashes = mix64((sums[ends] - sums[begins]) * powers(INVERSE, size)[begins])
    return hashes, np.diff(np.searchsorted(begins, edges))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def packed_lists(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """One binary value for each stretch of the C-ordered rows of ``values``, from ``starts`` on."""
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    edges = np.append(starts, len(values)) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])
