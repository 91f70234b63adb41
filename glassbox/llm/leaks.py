"""Find documents that hold passages of a benchmark.

A benchmark item leaks into a document if some window of the document, as long as the
item, has a weighted Jaccard similarity of 0.8 or more to it. The sets compared are
five-word sequences, weighted by how often they occur.

Windows get a 64-bit SimHash. The fingerprint is cut into blocks. Two fingerprints
within the radius differ by few bits in at least one block, so an index of all such
block values of the items finds every item within the radius. Each of those is then
compared exactly.

A window needs most of its word sequences from items of its own size. A bit table of
fixed size over the benchmark's word sequences tells windows that can't have them, and
these get no fingerprint. The table has no false negatives, however large the benchmark.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.hashing import GOLDEN, mix64
from glassbox.llm.documents import without_keys
from glassbox.llm.words import Words, text_blocks
from glassbox.session import fresh_dir, ship_package

SHINGLE_WORDS = 5
RADIUS = 19
BLOCK_BITS = (13, 13, 13, 13, 12)
TABLE_BITS = 24
CHUNK = 1 << 16
WINDOW_SCHEMA = "doc_id long, id_key long, text_key long, start_word int, n_words int, fingerprint long, shingles array<long>, blocks array<long>"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item found in it, with the most similar window.

    Columns: ``doc_id``, ``id_key`` and ``text_key`` (``xxhash64`` of id and text), ``item_id``,
    ``similarity``, ``start_word``, ``n_words``. ``docs`` needs ``doc_id`` and ``text``,
    ``benchmark`` needs ``item_id`` and ``text``. A document shorter than an item is one window.
    Items of fewer than five words say too little to be searched for. Null texts have no words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = fresh_dir(spark, "leaks")
    (benchmark.select("item_id", "text").where("text is not null").distinct()
     .mapInArrow(_items, "item_id long, n_words int, fingerprint long, shingles array<long>, blocks array<long>, marks array<long>")
     .write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items")
    sizes = sorted(row[0] for row in items.select("n_words").distinct().collect())
    table = spark.sparkContext.broadcast(_bit_table(items))

    (docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
     .mapInArrow(lambda batches: _windows(batches, table, sizes, threshold), WINDOW_SCHEMA).write.parquet(f"{folder}/windows"))
    windows = spark.read.parquet(f"{folder}/windows").withColumn("window", F.xxhash64("n_words", "shingles"))

    different = windows.select("window", "fingerprint", "blocks", "shingles").dropDuplicates(["window"])
    near = (different.select("window", "fingerprint", F.explode("blocks").alias("block"))
            .join(items.select("item_id", F.col("fingerprint").alias("other"), F.explode("blocks").alias("block")), "block")
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= RADIUS)
            .select("window", "item_id", "other").distinct())
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    similar = (near.join(different.select("window", "shingles"), "window")
               .join(items.select("item_id", F.col("fingerprint").alias("other"), F.col("shingles").alias("item_shingles")), ["item_id", "other"])
               .select("window", "item_id", (common / (F.size("shingles") + F.size("item_shingles") - common)).alias("similarity"))
               .where(F.col("similarity") >= threshold))
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("start"), "n_words")).alias("best")
    return (windows.select("doc_id", "id_key", "text_key", "window", "start_word", "n_words").join(similar, "window")
            .groupBy("doc_id", "id_key", "text_key", "item_id").agg(best)
            .select("doc_id", "id_key", "text_key", "item_id", "best.similarity", (-F.col("best.start")).alias("start_word"), "best.n_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    return without_keys(docs, benchmark_leaks(docs, benchmark, threshold))


def _marks(shingles: np.ndarray, n_words) -> np.ndarray:
    """Bits of the table that stand for word sequences in items of ``n_words``."""
    return mix64(shingles ^ np.uint64(n_words)) >> np.uint64(64 - TABLE_BITS)


def _bit_table(items: DataFrame) -> np.ndarray:
    """The marks of all items as a bit table; its size doesn't depend on the benchmark's."""
    mark = items.select(F.explode("marks").alias("mark"))
    rows = mark.groupBy(F.shiftright("mark", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 as int)))").alias("bits")).collect()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for slot, bits in rows:
        table[slot] = bits
    return table.view(np.uint64)


def _set(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return (table[marks >> np.uint64(6)] >> (marks & np.uint64(63))) & np.uint64(1) > 0


def _block_values(fingerprints: np.ndarray, n_words: np.ndarray, bits: int) -> np.ndarray:
    """A key of item size, block and block value for each block, with up to ``bits`` bits flipped."""
    keys, shift = [], 0
    for k, width in enumerate(BLOCK_BITS):
        flips = np.array([sum(1 << b for b in some) for n in range(bits + 1) for some in itertools.combinations(range(width), n)], np.uint64)
        value = (fingerprints >> np.uint64(shift)) & np.uint64((1 << width) - 1)
        size = (n_words.astype(np.uint64) * np.uint64(len(BLOCK_BITS)) + np.uint64(k)) << np.uint64(max(BLOCK_BITS))
        keys.append((value ^ size)[:, None] ^ flips)
        shift += width
    return np.concatenate(keys, axis=1).view(np.int64)


def _described(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """SimHash of each stretch of shingles, and the shingles told apart by how often they came before in it."""
    prints = np.zeros(len(starts), np.uint64)
    edges = np.append(starts, len(shingles))
    for at in range(0, len(starts), CHUNK // 64):
        part = edges[at:at + CHUNK // 64 + 1]
        bits = np.unpackbits(shingles[part[0]:part[-1]].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, part[:-1] - part[0], axis=0, dtype=np.int64)
        prints[at:at + len(part) - 1] = np.packbits(2 * ones > np.diff(part)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    group = np.repeat(np.arange(len(starts)), np.diff(edges))
    order = np.lexsort((shingles, group))
    new = np.append(True, (np.diff(group[order]) > 0) | (shingles[order][1:] != shingles[order][:-1]))
    rank = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    counted = np.empty_like(shingles)
    counted[order] = mix64(shingles[order] + rank.astype(np.uint64) * np.uint64(GOLDEN))
    return prints, counted


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values.view(np.int64)))


def _rows(values: np.ndarray) -> pa.ListArray:
    return _lists(values.ravel(), np.arange(len(values)) * values.shape[1])


def _items(batches) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = Words(block.column("text"))
        kept = np.flatnonzero(words.counts >= SHINGLE_WORDS)
        if not len(kept):
            continue
        hashes, inside = words.sequences(SHINGLE_WORDS)
        shingles, n_words = hashes[inside], words.counts[kept]
        starts = np.cumsum(n_words - SHINGLE_WORDS + 1) - (n_words - SHINGLE_WORDS + 1)
        prints, counted = _described(shingles, starts)
        size = np.repeat(n_words, n_words - SHINGLE_WORDS + 1).astype(np.uint64)
        marks = np.stack([_marks(shingles, 0), _marks(shingles, size)], axis=1)
        yield pa.RecordBatch.from_arrays(
            [block.column("item_id").take(pa.array(kept)), pa.array(n_words.astype(np.int32)), pa.array(prints.view(np.int64)), _lists(counted, starts),
             _rows(_block_values(prints, n_words, RADIUS // len(BLOCK_BITS))), _lists(marks.ravel(), 2 * starts)],
            names=["item_id", "n_words", "fingerprint", "shingles", "blocks", "marks"])


def _windows(batches, table, sizes: list[int], threshold: float) -> Iterator[pa.RecordBatch]:
    """Windows of the size of some item that can reach the threshold."""
    for block in text_blocks(batches):
        words = Words(block.column("text"))
        hashes, inside = words.sequences(SHINGLE_WORDS)
        known = np.flatnonzero(inside)
        known = known[_set(table.value, _marks(hashes[known], 0))]
        for n in sizes if len(known) else ():
            own = known[_set(table.value, _marks(hashes[known], n))]
            starts, count = _candidates(own, words, n, threshold)
            for at in range(0, len(starts), CHUNK):
                yield from _described_windows(block, words, hashes, starts[at:at + CHUNK], count[at:at + CHUNK], n)


def _candidates(own: np.ndarray, words: Words, n: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of shingles of each window with enough of the positions ``own``."""
    size = n - SHINGLE_WORDS + 1
    document = words.document[own]
    # Of two sets of this size, so many members are common at the threshold.
    least = int(np.ceil(2 * threshold / (1 + threshold) * size - 1e-9))
    last = own[least - 1:]
    near = (last - own[:len(last)] < size) & (document[least - 1:] == document[:len(last)])
    low, high = last[near] - size + 1, own[:len(last)][near]
    count = high - low + 1
    starts = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    of = np.repeat(document[:len(last)][near], count)
    starts = np.unique(starts[(starts >= words.first[of]) & (starts + n <= words.first[of + 1])])
    short = np.unique(document)
    short = short[(words.counts[short] < n) & (words.counts[short] - SHINGLE_WORDS + 1 >= threshold * size)]
    return np.append(starts, words.first[short]), np.append(np.full(len(starts), size), words.counts[short] - SHINGLE_WORDS + 1)


def _described_windows(block: pa.RecordBatch, words: Words, hashes: np.ndarray, starts: np.ndarray, count: np.ndarray, n: int) -> Iterator[pa.RecordBatch]:
    first = np.cumsum(count) - count
    prints, counted = _described(hashes[np.repeat(starts - first, count) + np.arange(count.sum())], first)
    document = words.document[starts]
    rows = block.take(pa.array(document))
    blocks = _block_values(prints, np.full(len(starts), n), 0)
    yield pa.RecordBatch.from_arrays(
        [*(rows.column(c) for c in ("doc_id", "id_key", "text_key")), pa.array((starts - words.first[document]).astype(np.int32)), pa.array(np.full(len(starts), n, np.int32)),
         pa.array(prints.view(np.int64)), _lists(counted, first), _rows(blocks)],
        names=["doc_id", "id_key", "text_key", "start_word", "n_words", "fingerprint", "shingles", "blocks"])
