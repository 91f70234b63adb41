"""Score reviews as they arrive, exactly once per review.

Review files land in a folder; a Structured Streaming query picks up new
files, scores each review with a text scorer, drops repeated deliveries of
a review across all batches and appends the result to a Parquet table.

* The scorer is a plain Column expression, so scoring stays in generated
  code; the scored row is narrow (ids, time, z, label, confidence), so the
  deduplication shuffle never carries review text.
* Deduplication keeps every review_id seen in the state store, without a
  watermark, because late deliveries must still be recognised as repeats
  whatever their age. Keys are longs, so the state is small per key; the
  RocksDB provider keeps it on disk and spreads it over the shuffle
  partitions, which must not change between restarts.
* The Parquet sink and the checkpoint together give exactly-once output:
  a restarted query resumes from the last committed batch, and readers of
  the sink see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from glassbox.operators.scorers import LexiconScorer, audit_text_scorer

STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scored_review_stream(spark: SparkSession, source: str, schema: StructType | str,
                         scorer: LexiconScorer | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of distinct, scored reviews read from ``source``.

    Rows with NULL text are skipped; blank texts score z = 0. Output:
    review_id, product_id, created_at, z, label, confidence.
    """
    scorer = scorer or audit_text_scorer()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source)
    s = scorer.score(F.col("text"))
    scored = raw.where(F.col("text").isNotNull()).select(
        "review_id", "product_id", "created_at", s.alias("s"))
    return scored.dropDuplicates(["review_id"]).select(
        "review_id", "product_id", "created_at", "s.z", "s.label", "s.confidence")


def run_review_scoring(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       schema: StructType | str, scorer: LexiconScorer | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the scoring query appending to ``sink``.

    With ``available_now`` the query processes every file present, in as many
    batches as ``max_files_per_trigger`` asks, and stops; call it again after
    new files land. Otherwise it runs until stopped.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    stream = scored_review_stream(spark, source, schema, scorer, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
