"""Current-score table: batches of the score log are appended, and the newest call of each key wins.

A merge only adds rows, so merges can run at the same time, in any order, or twice. Reading
counts each call once and takes the newest per review, model and variant. A merge that
dies half-way may leave some of its calls behind; repeating it completes the table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from glassbox.operators.calls import KEY, latest_calls, valid_calls

CALL_SCHEMA = "review_id long, model_name string, variant string, score_id long, label string, score double, scored_at timestamp"


class ScoreTable:
    """The newest score per review, model and variant, kept as the valid calls it follows from."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def merge(self, batch: DataFrame) -> None:
        """Add a batch of raw log rows. Calls without a usable label or score are left out."""
        valid_calls(batch).select(*KEY, "score_id", "label", "score", "scored_at").write.mode("append").parquet(self.path)

    def calls(self) -> DataFrame:
        """All calls merged so far; those merged twice are there twice."""
        try:
            return self.spark.read.schema(CALL_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], CALL_SCHEMA)

    def current(self) -> DataFrame:
        """One row per key: its newest call, ties to the larger ``score_id``, and its number of different calls."""
        return latest_calls(self.calls(), with_counts=True)
