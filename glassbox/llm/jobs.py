"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

A job applies one operator with its production parameters to a whole table. Where
the operator returns texts, ids or files, the job returns their digests, so that two
runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.llm import archives, backoff, clusters, codes, leaks, near_copies, near_vectors, outliers, personal, quality, repeats, tokens
from glassbox.sources.tables import read_table


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: probabilities that it is junk or abusive, and whether it is kept for training."""
    found = quality.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return found.select("doc_id", "junk", "abusive", "kept")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as part of a repeated passage of 35 words or more, digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), min_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its class of near copies and the number of other texts similar to its own."""
    found = near_copies.near_copies(read_table(spark, tables_dir, "documents"), threshold=0.8, shingle_words=5)
    return found.select("doc_id", "class_id", "n_links", "is_first")


def token_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: token count, digest of the token ids, digest of the text decoded from them."""
    bpe = tokens.ByteBpe(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE))
    decoded = bpe.decode(bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, read back from the archives: payload size and digest, and the page it refers to for its payload."""
    found = archives.archive_round_trip(read_table(spark, tables_dir, "pages"))
    digest = F.coalesce(F.sha1("payload"), "payload_digest")
    return found.select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the passage most similar to it."""
    found = leaks.benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), threshold=0.8)
    return found.select("doc_id", "item_id", "similarity", "start_word", "n_words")


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules, and whether it passes the fixed and the robust ones."""
    found = outliers.judge_outliers(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of each kind of personal data, a digest of their spans, and all spans as text."""
    found = personal.find_personal_data(read_table(spark, tables_dir, "documents"))

    def written(spans: str) -> Column:
        names = F.array(*map(F.lit, personal.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(personal.PATTERNS)]
    every_row = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return found.select("*", every_row).select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, sum of their log scores under the corpus's own trigram model, and the mean."""
    found = backoff.backoff_scores(read_table(spark, tables_dir, "documents"))
    return found.withColumn("mean_log_score", F.col("log_score") / F.nullif(F.col("n_words"), F.lit(0)))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector of 64 finite components: its cluster of 16, distances as integers, and a digest of its centroid."""
    found = clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), n_clusters=16, rounds=3, size=64, scale=64)
    written = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(written, 256).alias("centroid_sha256"))


def near_vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: others of its label with a cosine of 0.98 or more, its component, and whether it stands for it."""
    found = near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable vector: its code in hexadecimal, its error and that of its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found, books = codes.compress_vectors(vectors, parts=8, entries=16, rounds=6, size=64, scale=4096)
    return codes.with_label_error(found).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"),
        "error", "label_error", F.lit(codes.codebooks_digest(books)).alias("codebooks_sha256"))
