"""Jobs over the model score log joined to reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.functions import text
from glassbox.functions.arrays import bind
from glassbox.functions.text import normalise_label
from glassbox.operators import calls as C
from glassbox.operators import drift, metrics, recalibration, slices
from glassbox.operators.joins import salted_lookup_join
from glassbox.operators.linear import linear_surrogate
from glassbox.operators.reviews import clean_reviews, distinct_by_key, is_clean, truth_label
from glassbox.operators.upsert import ScoreTable
from glassbox.session import fresh_dir
from glassbox.sources.tables import read_table

LENGTH_EDGES = [0, 50, 100, 200, 500, 10000]
CONFIDENCE_EDGES = [0.5, 0.7, 0.9, 0.95, 1.0]
NOISE_VARIANTS = ["polarity_swap", "remove_negations", "typos"]


def _log(spark, d) -> DataFrame:
    return read_table(spark, d, "review_scores")


def _latest(spark, d) -> DataFrame:
    return C.latest_calls(C.valid_calls(_log(spark, d)))


def _clean_truth(spark, d) -> DataFrame:
    return clean_reviews(read_table(spark, d, "reviews"), [])


def paired_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest original prediction beside the latest prediction of each variant."""
    return C.paired_predictions(_latest(spark, tables_dir))


def flip_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reviews whose label changes under each variant, per model."""
    s = C.flip_summary(C.paired_predictions(_latest(spark, tables_dir)), ["model_name", "variant"])
    return s.select("model_name", "variant", "n", "flips", "flip_rate")


def confidence_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute change of top-label confidence per model and variant."""
    s = C.flip_summary(C.paired_predictions(_latest(spark, tables_dir)), ["model_name", "variant"])
    return s.select("model_name", "variant", "n", "mean_shift")


def accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and positive-class recall of each model's latest original calls."""
    orig = _latest(spark, tables_dir).where(F.col("variant") == "original")
    joined = orig.join(_clean_truth(spark, tables_dir), "review_id")
    pos = F.col("truth") == "POSITIVE"
    return joined.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("label") == F.col("truth")).cast("double")).alias("accuracy"),
        F.coalesce(F.try_divide(F.count_if(pos & (F.col("label") == "POSITIVE")), F.count_if(pos)),
                   F.lit(0.0)).alias("recall"))


def _judged(spark, d, attributes: list[Column] = (), kept: tuple[str, ...] = ("review_id", "model_name", "label", "score")) -> DataFrame:
    """The latest original call of each model on each clean review, with label, score, truth and attributes of the review."""
    original = C.latest_calls(C.valid_calls(_log(spark, d)).where(F.col("variant") == "original"))
    return original.select(*kept).join(clean_reviews(read_table(spark, d, "reviews"), list(attributes)), "review_id")


def weak_slice_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and overconfidence of each model by language, length and quarter of the reviews, alone and combined."""
    lang = F.coalesce(F.nullif(F.lower(text.strip_ws("lang")), F.lit("")), F.lit("unknown"))
    length = F.coalesce(bind(text.word_count("text"), lambda words: metrics.right_closed_bin(words, LENGTH_EDGES)).cast("string"), F.lit("none"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    quarter = F.concat(F.year(day), F.lit("Q"), F.quarter(day))
    judged = _judged(spark, tables_dir, [lang.alias("lang"), length.alias("length_bin"), quarter.alias("quarter")])
    return slices.slice_audit(judged, ["lang", "length_bin", "quarter"])


def model_upgrade_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What replacing each model by each other one would fix and break.

    Writes ``<out>/broken``, the reviews that the old model gets right and the new one wrong.
    """
    out = (out_dir or fresh_dir(spark, "model-upgrade")).rstrip("/")
    _judged(spark, tables_dir).write.parquet(f"{out}/judged")
    pairs = slices.model_pairs(spark.read.parquet(f"{out}/judged"))
    pairs.where("old_right and not new_right").select("old_model", "new_model", "review_id").write.parquet(f"{out}/broken")
    return slices.upgrade_report(pairs)


def recalibration_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often each model is right at each level of confidence, as steps that rise with its score.

    Writes ``<out>/steps``, which is returned, and ``<out>/calls``, the judged calls with their corrected confidence.
    """
    out = (out_dir or fresh_dir(spark, "recalibration")).rstrip("/")
    _judged(spark, tables_dir, kept=("review_id", "model_name", "label", "score", "score_id")).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    steps = recalibration.isotonic_steps(judged.withColumn("right", F.col("label") == F.col("truth")), "model_name", "score", "right")
    steps.withColumnRenamed("mean_score", "mean_confidence").write.parquet(f"{out}/steps")
    steps = spark.read.parquet(f"{out}/steps")
    recalibration.corrected(judged.select("model_name", "score_id", "score"), steps, "model_name", "score").select("score_id", "score", "corrected").write.parquet(f"{out}/calls")
    return steps


def logged_model_surrogate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A linear surrogate of each model's logged probabilities on the words of the rewrite rules."""
    rules = read_table(spark, tables_dir, "rewrite_rules").select(F.lower(text.strip_ws("find_text"))).distinct()
    listed = sorted(row[0] for row in rules.collect())
    held = F.array_intersect(text.words(F.lower(text.truncate("text", 512))), F.array(*map(F.lit, listed)).cast("array<string>"))
    judged = _judged(spark, tables_dir, [held.alias("held")])
    positive = F.when(F.col("label") == "POSITIVE", F.col("score")).otherwise(1 - F.col("score"))
    return linear_surrogate(judged.withColumn("p", positive), "model_name", "held", "p", listed).select(
        "model_name", F.col("feature").alias("word"), F.col("n").alias("n_reviews"), "weight", "intercept", "r2")


def model_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each model's original-text predictions of each month are from those of its first month."""
    calls = C.distinct_calls(C.valid_calls(_log(spark, tables_dir)).where(F.col("variant") == "original"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("scored_at") / F.lit(86_400_000_000)).cast("int"))
    positive = F.when(F.col("label") == "POSITIVE", F.col("score")).otherwise(1 - F.col("score"))
    months = calls.select("model_name", F.substring(day.cast("string"), 1, 7).alias("month"), "label", "score", positive.alias("p"))
    told = months.groupBy("model_name", "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == "POSITIVE").cast("double")).alias("positive_share"), F.avg("score").alias("mean_confidence"))
    moved = drift.distance_to_first(months, "model_name", "month", "p")
    return told.join(moved, ["model_name", "month"]).select(
        "model_name", "month", "n", "positive_share", "mean_confidence", "distance",
        (F.col("distance") > 1.358 * F.sqrt(1 / F.col("n") + 1 / F.col("n_first"))).alias("drifted"))


def _length_corr(spark, d) -> DataFrame:
    orig = _latest(spark, d).where(F.col("variant") == "original")
    rev = read_table(spark, d, "reviews").where(F.col("text").isNotNull())
    words = distinct_by_key(rev.select("review_id", text.word_count("text").alias("words")), "review_id")
    joined = orig.join(words, "review_id")
    return joined.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), metrics.pearson("words", "score").alias("corr"))


def length_confidence_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of review word count and stored confidence, per model."""
    return _length_corr(spark, tables_dir)


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: original-text accuracy, length correlation and flip rate per noise.

    One aggregate of the log gives each review and model its latest call of every variant,
    which serves all parts. Reviews are read once too, as a narrow table of id, truth (clean
    reviews only) and word count.
    """
    latest = C.latest_by_variant(C.valid_calls(_log(spark, tables_dir)), ["original", *NOISE_VARIANTS])
    rev = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
    facts = distinct_by_key(rev.select(
        "review_id", F.when(is_clean(), truth_label()).alias("truth"),
        text.word_count("text").alias("words")), "review_id")
    known = latest.join(facts, "review_id", "left")
    right = (F.col("original.label") == F.col("truth")).cast("double")
    flips = [F.avg((F.col("original.label") != F.col(f"{v}.label")).cast("double")).alias(f"flip_{v}") for v in NOISE_VARIANTS]
    summary = known.groupBy("model_name").agg(F.avg(right).alias("accuracy"), metrics.pearson("words", F.col("original.score")).alias("corr"), *flips)
    return summary.where(F.col("accuracy").isNotNull())


def confidence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and count per confidence bin of each model's original-text calls.

    Calls are first reduced to counts per (review, model, label, bin), so a
    review scored very often contributes a handful of rows to the join.
    """
    calls = C.distinct_calls(C.valid_calls(_log(spark, tables_dir))).where(F.col("variant") == "original")
    binned = calls.withColumn("bin", metrics.right_closed_bin("score", CONFIDENCE_EDGES))
    pre = binned.groupBy("review_id", "model_name", "label", "bin").agg(F.count(F.lit(1)).alias("k"))
    joined = pre.join(_clean_truth(spark, tables_dir), "review_id")
    aggs = []
    for i in range(len(CONFIDENCE_EDGES) - 1):
        hit = F.col("bin") == i
        aggs += [F.coalesce(F.sum(F.when(hit, F.col("k"))), F.lit(0)).alias(f"n{i}"),
                 F.sum(F.when(hit & (F.col("label") == F.col("truth")), F.col("k"))
                       .when(hit, F.lit(0))).alias(f"c{i}")]
    wide = joined.groupBy("model_name").agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(i).alias("bin"), F.lit(CONFIDENCE_EDGES[i]).cast("double").alias("lo"),
        F.lit(CONFIDENCE_EDGES[i + 1]).cast("double").alias("hi"),
        F.col(f"n{i}").cast("long").alias("n"),
        F.try_divide(F.col(f"c{i}").cast("double"), F.col(f"n{i}")).alias("accuracy"))
        for i in range(len(CONFIDENCE_EDGES) - 1)])
    return wide.select("model_name", F.inline(rows))


def correct_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call flagged correct when its normalised label equals the review's truth."""
    calls = C.distinct_calls(_log(spark, tables_dir)).select(
        "score_id", "review_id", normalise_label("label").alias("pred"))
    truth = distinct_by_key(read_table(spark, tables_dir, "reviews").select(
        "review_id", truth_label().alias("truth")), "review_id")
    joined = salted_lookup_join(calls, truth, "review_id", "score_id", "left")
    return joined.select("score_id", "review_id", "pred", "truth",
                         F.coalesce(F.col("pred") == F.col("truth"), F.lit(False)).alias("correct"))


def label_to_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-class probability vector from each valid call's label and score."""
    calls = C.distinct_calls(C.valid_calls(_log(spark, tables_dir)))
    positive = F.col("label") == "POSITIVE"
    s = F.col("score")
    return calls.select(
        "score_id",
        F.when(positive, F.array(F.lit(1.0) - s, s)).otherwise(F.array(s, F.lit(1.0) - s)).alias("probability"),
        F.when(positive, 1).otherwise(0).alias("pred_index"))


def score_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the whole score log into a current-score table and return it."""
    table = ScoreTable(spark, table_path or fresh_dir(spark, "current-scores"))
    table.merge(_log(spark, tables_dir))
    return table.current()


def score_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean score table plus quarantine of unusable or orphan calls.

    Writes ``<out>/scores`` and ``<out>/quarantine`` (score_id, reason) and
    returns the clean table as written.
    """
    out = (out_dir or fresh_dir(spark, "score-ingest")).rstrip("/")
    calls = C.distinct_calls(_log(spark, tables_dir)).withColumn("label", normalise_label("label"))
    ids = distinct_by_key(read_table(spark, tables_dir, "reviews").select("review_id"), "review_id") \
        .withColumn("_exists", F.lit(True))
    checked = salted_lookup_join(calls, ids, "review_id", "score_id", "left")
    reason = (F.when(~F.coalesce(F.col("label").isin("POSITIVE", "NEGATIVE"), F.lit(False)), "bad_label")
              .when(F.col("score").isNull() | (F.col("score") < 0.5) | (F.col("score") > 1.0), "bad_score")
              .when(F.col("_exists").isNull(), "orphan"))
    tagged = checked.withColumn("reason", reason).drop("_exists")
    tagged.write.mode("errorifexists").partitionBy("reason").parquet(f"{out}/_tagged")
    tagged = spark.read.schema(tagged.schema).parquet(f"{out}/_tagged")
    clean = tagged.where(F.col("reason").isNull()).select(
        "score_id", "review_id", "model_name", "variant", "label", "score",
        F.when(F.col("label") == "POSITIVE", F.col("score")).otherwise(F.lit(1.0) - F.col("score"))
        .alias("p_positive"), "scored_at")
    clean.write.mode("errorifexists").parquet(f"{out}/scores")
    tagged.where(F.col("reason").isNotNull()).select("score_id", "reason") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/scores")


def review_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, deduplicated review table plus quarantine of rejected reviews.

    Writes ``<out>/reviews`` and ``<out>/quarantine`` (review_id, reason) and
    returns the clean table as written.
    """
    out = (out_dir or fresh_dir(spark, "review-ingest")).rstrip("/")
    rev = distinct_by_key(read_table(spark, tables_dir, "reviews"), "review_id")
    reason = (F.when(F.col("polarity").isNull(), "null_polarity")
              .when(~F.col("polarity").isin(1, 2), "bad_polarity")
              .when(~text.has_content("text"), "empty_text"))
    tagged = rev.withColumn("reason", reason)
    tagged.write.mode("errorifexists").partitionBy("reason").parquet(f"{out}/_tagged")
    tagged = spark.read.schema(tagged.schema).parquet(f"{out}/_tagged")
    late_days = F.floor((F.unix_micros("ingested_at") - F.unix_micros("created_at")) / F.lit(86_400_000_000))
    clean = tagged.where(F.col("reason").isNull()).select(
        "review_id", "product_id", "polarity", truth_label().alias("label"), "text",
        F.lower(text.strip_ws("lang")).alias("lang"), "created_at", "ingested_at",
        late_days.cast("int").alias("late_days"))
    clean.write.mode("errorifexists").parquet(f"{out}/reviews")
    tagged.where(F.col("reason").isNotNull()).select("review_id", "reason") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reviews")
