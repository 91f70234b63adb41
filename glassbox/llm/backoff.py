"""Score texts with a stupid-backoff language model counted on the same corpus.

The score of a word after its context is the relative frequency of the longest n-gram
that the corpus has at least ``least_count`` times, times a penalty for each word by which
the context had to be cut.

Documents are dealt into blocks by a hash. A block lists its different n-grams once, with
counts, sorted by hash. Slices of the hash range partition the count table: each task gets
one slice from all blocks, adds the counts up, and answers each block in the block's own
order. The answers then meet the documents of the block again, whose scores are summed per
document. N-grams thus travel once for each block, not once for each time they occur.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.hashing import mix64
from glassbox.llm.words import Words
from glassbox.operators.fanout import work_partitions
from glassbox.session import ship_package

BLOCK_BYTES = 6 << 20
# A task holds the n-grams of one slice at a time, some 3 million for so much text.
SLICE_BYTES = 12 << 20
# The hashes of n-grams are wider than the corpus's size in bytes by so many bits: about one n-gram in four million shares its hash.
SPARE_BITS = 20
# Stands for the number of all words.
EVERY_WORD = np.uint64(0x5851F42D4C957F2D)


def backoff_scores(docs: DataFrame, order: int = 3, least_count: int = 2, penalty: float = 0.4) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score``, the sum of the words' log scores, for each row of ``docs``.

    Counts cover all rows, each document's own words included. At the beginning of a document
    the context is as long as there are words, without a penalty. Texts without words score 0.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    slices, shift = slice_count(size, 4 * work_partitions(docs)), np.uint64(max(0, 64 - SPARE_BITS - int(size).bit_length()))
    dealt = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")).repartition(work_partitions(docs), "block")
    counts = dealt.groupBy("block").applyInArrow(lambda key, rows: _counts(key, rows, order, slices, shift), "block long, slice int, grams binary, counts binary")
    totals = counts.groupBy("slice").applyInArrow(_totals, "block long, slice int, counts binary")
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda rows, answers: _scores(rows, answers, order, least_count, penalty, shift), "doc_id long, n_words long, log_score double")


def slice_count(size: int, least: int) -> int:
    """So many slices that the share of each in ``size`` bytes of text is bounded, and no fewer than ``least``."""
    return max(least, size // SLICE_BYTES + 1)


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on, so that the many zeros compress well."""
    return values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _grams(rows: pa.Table, order: int, shift: np.uint64) -> tuple[Words, list[np.ndarray], np.ndarray]:
    """The words; for each n, where n-grams end; and the hashes of all n-grams, the shorter ones first."""
    words = Words(pa.concat_arrays(rows["text"].chunks) if rows.num_rows else pa.array([], pa.string()))
    ends, hashes = [np.arange(len(words.hashes))], [words.hashes]
    for n in range(2, order + 1):
        found, inside = words.sequences(n)
        at = np.flatnonzero(inside)
        ends.append(at + n - 1)
        hashes.append(mix64(found[at] + np.uint64(n)))
    return words, ends, np.concatenate([*hashes, [EVERY_WORD]]) >> shift


def _counts(key, rows: pa.Table, order: int, slices: int, shift: np.uint64) -> pa.Table:
    words, _, grams = _grams(rows, order, shift)
    grams, counts = np.unique(grams, return_counts=True)
    counts[np.searchsorted(grams, EVERY_WORD >> shift)] = len(words.hashes)
    # Sorted hashes fall into slices one after the other. Only slices with n-grams of the block get a row.
    slice_of = (grams << shift >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, slice_of[1:] != slice_of[:-1]))
    full, part = slice_of[starts].astype(np.int32), [slice(a, b) for a, b in itertools.pairwise([*starts, len(grams)])]
    return pa.table({"block": pa.array([key[0].as_py()] * len(full), pa.int64()), "slice": pa.array(full, pa.int32()),
                     "grams": pa.array([_packed(np.diff(grams[p], prepend=np.uint64(0))) for p in part], pa.binary()), "counts": pa.array([_packed(counts[p]) for p in part], pa.binary())})


def _totals(rows: pa.Table) -> pa.Table:
    grams = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in rows["grams"].to_pylist()]
    _, of = np.unique(np.concatenate(grams), return_inverse=True)
    sums = np.bincount(of, np.concatenate([_unpacked(c) for c in rows["counts"].to_pylist()]))
    answers = np.split(sums[of], np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"block": rows["block"], "slice": rows["slice"], "counts": pa.array([_packed(a) for a in answers], pa.binary())})


def _scores(rows: pa.Table, answers: pa.Table, order: int, least_count: int, penalty: float, shift: np.uint64) -> pa.Table:
    words, ends, grams = _grams(rows, order, shift)
    _, of = np.unique(grams, return_inverse=True)
    totals = np.concatenate([_unpacked(c) for c in answers.sort_by("slice")["counts"].to_pylist()]).astype(np.float64)[of]
    score = np.log(totals[:len(words.hashes)] / max(totals[-1], 1))
    shorter, at = totals[:len(words.hashes)], len(words.hashes)
    for end in ends[1:]:
        count = totals[at:at + len(end)]
        at += len(end)
        # Of an n-gram, the context ends one word before.
        score[end] = np.where(count >= least_count, np.log(count / shorter[end - 1]), score[end] + np.log(penalty))
        shorter = np.ones(len(words.hashes))
        shorter[end] = count
    return pa.table({"doc_id": rows["doc_id"], "n_words": words.counts.astype(np.int64), "log_score": np.bincount(words.document, score, minlength=rows.num_rows)})
