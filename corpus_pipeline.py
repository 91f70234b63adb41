"""Prepare a folder of tables for training: judge, deduplicate, decontaminate, clean and encode its documents.

``STAGES`` names the stages in order. Each takes the documents that its predecessor left
and the folder, which also holds the tables ``labels`` and ``benchmark``. ``run`` writes each
stage's documents to the shared checkpoint folder and reads them again for the next one, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from glassbox.llm.leaks import without_leaks
from glassbox.llm.near_copies import first_of_each_class
from glassbox.llm.personal import replace_personal_data
from glassbox.llm.quality import without_rejected
from glassbox.llm.tokens import RANKS_FILE, ByteBpe
from glassbox.session import fresh_dir
from glassbox.sources.tables import read_table


def keep_fit_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk and abuse."""
    return without_rejected(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def replace_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the name of its kind in place of personal data."""
    return replace_personal_data(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids as ``ids``. The vocabulary is in the folder that ``TOKENIZER_DIR`` names."""
    return ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).encode(docs)


STAGES = [
    ("quality classifier", keep_fit_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
