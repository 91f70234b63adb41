"""Find documents that are near copies of each other: a similarity join on word n-grams.

Two texts are linked if the Jaccard similarity of their sets of five-word sequences
is 0.8 or more. Candidates come from MinHash bands: texts that agree in all minimum
hashes of one band are candidates. The bands are as long as the wanted recall of links
at the threshold allows. Candidates are then compared exactly.

Equal texts count as one, so copies are never compared with each other. Texts that
candidates connect are compared together while they fit one block. Larger sets are dealt
into blocks, and a text meets another block only if it has a candidate there. Chains of
texts, each somewhat like the next, thus cost as much as they have candidates. Each pair of
blocks is a cell of its own, so a large set runs in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glassbox.functions.hashing import mix64
from glassbox.llm.components import connected_components
from glassbox.llm.documents import document_keys, likely_rows, one_for_each_key
from glassbox.llm.words import Words, text_blocks
from glassbox.session import fresh_dir, ship_package

TREES = 20
LONGEST_PREFIX = 12
# A block has about so many texts, and so many bytes of text.
BLOCK_TEXTS = 256
BLOCK_BYTES = 8 << 20
COLUMNS = 4096
MAP_BYTES = 1 << 20


def prefix_length(threshold: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix under which a pair at the threshold meets in some tree with the wanted probability."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.995, shingle_words: int = 5) -> DataFrame:
    """One row for each row of ``docs``, with its class of near copies.

    - ``doc_id``, ``text_key`` (``xxhash64`` of the text)
    - ``class_id``: smallest ``doc_id`` of the documents that links connect
    - ``n_links``: other texts, not counting copies, that are similar to this one
    - ``is_first``: the document stands for its class; repeated rows of it do too

    ``docs`` needs ``doc_id`` and ``text``. Texts with the same words are copies of each
    other; so are all texts without words, null ones among them. A text with fewer words
    than a shingle has one shingle of all its words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text", *document_keys(), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    folder = fresh_dir(spark, "near-copies")
    length = prefix_length(threshold, recall)
    docs.mapInArrow(lambda batches: _signatures(batches, length, shingle_words),
                    "doc_id long, id_key long, text_key long, size long, text_id long, nodes array<long>").write.parquet(f"{folder}/signatures")
    signatures = spark.read.parquet(f"{folder}/signatures")

    comparison_cells(signatures, connected_components(_candidates(signatures))).write.parquet(f"{folder}/cells")
    _compared(docs, spark.read.parquet(f"{folder}/cells"), threshold, shingle_words).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links.select(F.col("text_id").alias("a"), F.col("root").alias("b")))

    texts = (signatures.groupBy("text_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("document"))
             .join(links.groupBy("text_id").agg(F.sum("n_links").alias("n_links")), "text_id", "left")
             .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
             .withColumn("root", F.coalesce("root", "text_id")))
    classes = texts.groupBy("root").agg(F.min("document").alias("first"))
    texts = texts.join(classes, "root").select("text_id", "first", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return (signatures.drop("nodes", "size").join(texts, "text_id")
            .select("doc_id", "text_key", F.col("first.doc_id").alias("class_id"), "n_links", is_first.alias("is_first")))


def first_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class one document stays, in one row."""
    return one_for_each_key(docs, near_copies(docs, **options).where("is_first").select(F.xxhash64("doc_id").alias("id_key"), "text_key"))


def _signatures(batches, length: int, shingle_words: int) -> Iterator[pa.RecordBatch]:
    """Of each document, a hash of its words and its node in each tree; no nodes without words."""
    seeds = mix64(np.arange(1, 1 + TREES * length, dtype=np.uint64)) | np.uint64(1)
    for block in text_blocks(batches, max_bytes=MAP_BYTES):
        words = Words(block.column("text"))
        shingles, starts = words.shingles(shingle_words)
        full = np.flatnonzero(np.diff(starts))
        nodes = np.zeros((len(full), TREES), np.uint64)
        if len(full):
            for k, seed in enumerate(seeds):
                least = np.minimum.reduceat((shingles ^ seed) * seed, starts[full])
                nodes[:, k // length] = mix64(nodes[:, k // length] + least + np.uint64(k))
        edges = np.concatenate([[0], np.cumsum(np.diff(starts) > 0)]) * TREES
        yield pa.RecordBatch.from_arrays(
            [*(block.column(c) for c in ("doc_id", "id_key", "text_key", "size")), pa.array(words.texts().view(np.int64)),
             pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(nodes.ravel().view(np.int64)))],
            names=["doc_id", "id_key", "text_key", "size", "text_id", "nodes"])


def _candidates(signatures: DataFrame) -> DataFrame:
    """An edge from each text to the smallest one under the same node."""
    under = signatures.select("text_id", "nodes").dropDuplicates(["text_id"]).select("text_id", F.explode("nodes").alias("node"))
    least = F.min("text_id").over(Window.partitionBy("node"))
    return under.select(F.col("text_id").alias("a"), least.alias("b")).where("a != b").distinct()


def comparison_cells(signatures: DataFrame, components: DataFrame) -> DataFrame:
    """The cells in which each text is compared: ``root``, its ``block`` and the blocks it meets, ``others``.

    ``components`` has ``node`` and ``root`` for each text that candidates connect to a smaller one.
    ``id_key`` and ``text_key`` name one of the documents with the text.
    """
    members = components.select(F.col("node").alias("text_id"), "root").union(components.select("root", "root").distinct())
    one_each = signatures.groupBy("text_id").agg(F.min(F.struct("id_key", "text_key", "size", "nodes")).alias("row"))
    members = members.join(one_each, "text_id").select("text_id", "root", "row.*")
    needed = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("size") / BLOCK_BYTES)).cast("int")
    members = members.join(members.groupBy("root").agg(F.greatest(needed, F.lit(1)).alias("blocks")), "root")
    members = members.withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))

    under = members.where("blocks > 1").select("text_id", "block", F.explode("nodes").alias("node"))
    met = under.join(under.groupBy("node").agg(F.collect_set("block").alias("others")), "node")
    met = met.select("text_id", F.explode("others").alias("other")).groupBy("text_id").agg(F.collect_set("other").alias("others"))
    return members.join(met, "text_id", "left").select(
        "text_id", "id_key", "text_key", "root", "block", F.coalesce("others", F.array("block")).alias("others"))


def _compared(docs: DataFrame, cells: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """``text_id``, ``n_links`` and ``root``, the smallest text it is linked to, from each cell."""
    rows = (likely_rows(docs.select("id_key", "text_key", "text"), cells).join(cells, ["id_key", "text_key"])
            .select("text_id", "text", "root", "block", F.explode("others").alias("other"))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return rows.groupBy("root", "low", "high").applyInArrow(
        lambda key, rows: _links(key, rows, threshold, shingle_words), "text_id long, n_links long, root long")


def _links(key, rows: pa.Table, threshold: float, shingle_words: int) -> pa.Table:
    _, low, high = (k.as_py() for k in key)
    ids, first = np.unique(rows["text_id"].to_numpy(), return_index=True)
    rows = rows.take(pa.array(first))
    linked = similar_pairs(rows["text"].combine_chunks(), threshold, shingle_words)
    if low != high:
        block = rows["block"].to_numpy()
        linked &= block[:, None] != block[None, :]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(ids)).min(axis=1, initial=len(ids)))
        least = least[least]
        if (least == root).all():
            break
        root = least
    return pa.table({"text_id": ids, "n_links": linked.sum(axis=1).astype(np.int64), "root": ids[root]})


def similar_pairs(texts: pa.Array, threshold: float, shingle_words: int) -> np.ndarray:
    """Which of the texts have a Jaccard similarity of ``threshold`` or more to which others."""
    shingles, starts = Words(texts).shingles(shingle_words)
    n = len(texts)
    _, shingle = np.unique(shingles, return_inverse=True)
    both = np.unique(shingle * n + np.repeat(np.arange(n), np.diff(starts)))
    shingle, text = both // n, both % n
    size = np.bincount(text, minlength=n)
    shared = np.bincount(shingle)[shingle] > 1
    _, shingle = np.unique(shingle[shared], return_inverse=True)
    text = text[shared]
    common = np.zeros((n, n), np.float32)
    for at in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, COLUMNS):
        a, b = np.searchsorted(shingle, [at, at + COLUMNS])
        has = np.zeros((n, COLUMNS), np.float32)
        has[text[a:b], shingle[a:b] - at] = 1
        common += has @ has.T
    common = common.astype(np.float64)
    every = size[:, None] + size[None, :] - common
    linked = (common > 0) & (common / np.maximum(every, 1) >= threshold)
    np.fill_diagonal(linked, False)
    return linked
