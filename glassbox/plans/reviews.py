"""Jobs over the review table: profiling, text transforms, scoring and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glassbox.functions import rewrite, text
from glassbox.operators import influence, metrics, perturb, sampling, selection
from glassbox.operators.reviews import clean_reviews, clean_texts, distinct_by_key, truth_label
from glassbox.operators.scorers import AUDIT_NEGATIVE, AUDIT_POSITIVE, LexiconScorer, audit_text_scorer
from glassbox.sources.tables import read_table

LENGTH_EDGES = [0, 50, 100, 200, 500, 10000]
CONFIDENCE_EDGES = [0.5, 0.7, 0.9, 0.95, 1.0]
SEED = 33


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


# ---------------------------------------------------------------- row-wise

def char_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points per review text."""
    rev = _reviews(spark, tables_dir)
    return distinct_by_key(rev.select("review_id", text.char_count("text").alias("chars")), "review_id")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space separated words per review text."""
    rev = _reviews(spark, tables_dir)
    return distinct_by_key(rev.select("review_id", text.word_count("text").alias("words")), "review_id")


def truncate_text(spark: SparkSession, tables_dir: str, n: int = 512) -> DataFrame:
    """The first 512 code points of each review, as fed to a scorer."""
    rev = _reviews(spark, tables_dir)
    return distinct_by_key(rev.select(
        "review_id", text.truncate("text", n).alias("text_512"),
        (text.char_count("text") > n).alias("truncated")), "review_id")


def label_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polarity codes recoded to label names."""
    rev = _reviews(spark, tables_dir)
    return distinct_by_key(rev.select("review_id", "polarity", truth_label().alias("truth")), "review_id")


def right_closed_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts in right-closed length bins."""
    # Bins come after the deduplication, which keeps words from being counted again for every edge.
    return word_count(spark, tables_dir).withColumn("bin", metrics.right_closed_bin("words", LENGTH_EDGES))


def substring_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive reviews rewritten toward negative wording and vice versa."""
    rules = read_table(spark, tables_dir, "rewrite_rules")
    by_class = {2: perturb.ordered_rules(rules, "to_negative"),
                1: perturb.ordered_rules(rules, "to_positive")}
    rev = _reviews(spark, tables_dir)
    pol = F.col("polarity")
    rewritten = perturb.rewrite_by_class(F.col("text"), pol, by_class)
    rule_set = F.when(pol == 2, "to_negative").when(pol == 1, "to_positive")
    out = rev.select("review_id", rule_set.alias("rule_set"), rewritten.alias("rewritten"),
                     (rewritten != F.col("text")).alias("changed"))
    return distinct_by_key(out, "review_id")


def token_swap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-token sentiment swaps from the polarity_swap rule set."""
    pairs = perturb.swap_pairs(read_table(spark, tables_dir, "rewrite_rules"), "polarity_swap")
    swapped, n = rewrite.token_swap(F.col("text"), pairs)
    rev = _reviews(spark, tables_dir)
    return distinct_by_key(rev.select("review_id", swapped.alias("swapped"),
                                      n.alias("n_swapped")), "review_id")


def remove_negations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negation tokens removed."""
    cleaned, n = rewrite.remove_tokens(F.col("text"))
    rev = _reviews(spark, tables_dir)
    return distinct_by_key(rev.select("review_id", cleaned.alias("cleaned"),
                                      n.alias("n_removed")), "review_id")


def inject_typos(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Keyed random adjacent-character swaps in longer tokens."""
    rev = distinct_by_key(_reviews(spark, tables_dir).select("review_id", "text"), "review_id")
    toks = rev.select("review_id", text.tokens("text").alias("toks"))
    noisy = toks.select("review_id", "toks", rewrite.typo_tokens(
        F.col("toks"), F.col("review_id"), seed=seed).alias("out"))
    return noisy.select("review_id", F.array_join("out", " ").alias("noisy"),
                        F.size("toks").alias("n_tokens"),
                        F.when(F.col("toks").isNotNull(),
                               rewrite.count_changed(F.col("toks"), F.col("out"))).alias("n_changed"))


# ---------------------------------------------------------------- profiles

def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language frequencies, largest first, NULL dropped."""
    rev = distinct_by_key(_reviews(spark, tables_dir).select("review_id", "lang"), "review_id")
    counts = rev.where(F.col("lang").isNotNull()).groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over one row per distinct language.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("n"), "lang")
    return counts.withColumn("rank", F.row_number().over(w))


def text_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median of characters and words per review text."""
    rev = _reviews(spark, tables_dir).where(F.col("text").isNotNull())
    lens = distinct_by_key(rev.select("review_id", text.char_count("text").alias("c"),
                                      text.word_count("text").alias("w")), "review_id")
    return lens.agg(F.count(F.lit(1)).alias("n"),
                    F.avg("c").alias("mean_chars"), F.median("c").cast("double").alias("median_chars"),
                    F.avg("w").alias("mean_words"), F.median("w").cast("double").alias("median_words"))


def row_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk fetch of every review of the most reviewed product."""
    rev = _reviews(spark, tables_dir)
    top = (rev.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "product_id").limit(1).select("product_id"))
    # The requested ids form a table of their own; the lookup is a semi-join.
    ids = rev.join(F.broadcast(top), "product_id", "left_semi").select("review_id")
    return distinct_by_key(rev.join(ids, "review_id", "left_semi"), "review_id")


# ---------------------------------------------------------------- sampling

def sample_n(spark: SparkSession, tables_dir: str, n: int = 2000, seed: int = SEED) -> DataFrame:
    """Exactly n clean reviews, seeded and partition-independent.

    The draw sees ids only. Its ``n`` ids are then broadcast to fetch their rows, so other texts never move.
    """
    rev = _reviews(spark, tables_dir)
    drawn = sampling.sample_exact(clean_reviews(rev, []).select("review_id"), n, "review_id", seed)
    rows = rev.select("review_id", "product_id", "polarity", "text").join(F.broadcast(drawn), "review_id", "left_semi")
    return distinct_by_key(rows, "review_id")


def shuffle_limit(spark: SparkSession, tables_dir: str, n: int = 200, seed: int = SEED) -> DataFrame:
    """The first 200 clean reviews of a seeded random order."""
    clean = clean_reviews(_reviews(spark, tables_dir), [])
    return sampling.seeded_order(clean.select("review_id"), n, "review_id", seed).select("pos", "review_id")


# ---------------------------------------------------------------- scoring

def scored_clean_reviews(spark: SparkSession, tables_dir: str, keep: dict | None = None) -> DataFrame:
    """Clean reviews scored by the audit lexicon scorer, with correctness.

    ``keep`` maps extra output names to row-wise expressions over the raw
    review; they are computed before deduplication so the text itself is
    never shuffled.
    """
    keep = keep or {}
    s = audit_text_scorer()
    extra = [c.alias(n) for n, c in keep.items()]
    clean = clean_reviews(_reviews(spark, tables_dir), [s.score("text").alias("s"), *extra])
    return clean.select("review_id", "truth", "s.z", "s.label", "s.confidence", *keep) \
        .withColumn("correct", F.col("label") == F.col("truth"))


def score_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and confidence of every clean review."""
    return scored_clean_reviews(spark, tables_dir).select(
        "review_id", "z", "label", "confidence", "truth", "correct")


def calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and count per confidence bin of the audit scorer."""
    scored = scored_clean_reviews(spark, tables_dir)
    scored = scored.withColumn("correct_i", F.col("correct").cast("int"))
    return metrics.binned_report(scored, [], "confidence", CONFIDENCE_EDGES,
                                 {"n": "n", "accuracy": "mean:correct_i"})


def confidence_by_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence mean, sample std and count per word-count bin."""
    scored = scored_clean_reviews(spark, tables_dir, keep={"words": text.word_count("text")})
    return metrics.binned_report(scored, [], "words", LENGTH_EDGES,
                                 {"n": "n", "mean_confidence": "mean:confidence",
                                  "std_confidence": "std:confidence"}, edge_type="int")


def confusion_examples(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """One seeded random review per (truth, correct) cell."""
    scored = scored_clean_reviews(spark, tables_dir)
    return selection.random_pick_per_group(scored, ["truth", "correct"], "review_id", seed,
                                           ["label", "confidence"]) \
        .select("truth", "correct", "review_id", "label", "confidence")


def top_confident_per_class(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The k most confident clean reviews per predicted label."""
    scored = scored_clean_reviews(spark, tables_dir, keep={"preview": text.truncate("text", 300)})
    top = selection.top_k_per_group(scored, ["label"], [F.desc("confidence"), F.asc("review_id")], k)
    return top.select("label", F.col("rank").cast("int").alias("rank"), "review_id", "confidence", "preview")


def counterfactual_flip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite each clean review toward the opposite class and rescore."""
    rules = read_table(spark, tables_dir, "rewrite_rules")
    by_label = {"POSITIVE": perturb.ordered_rules(rules, "to_negative"),
                "NEGATIVE": perturb.ordered_rules(rules, "to_positive")}
    s = audit_text_scorer()
    clean = clean_reviews(_reviews(spark, tables_dir), ["text"])
    scored = clean.withColumn("s", s.score(F.col("text")))
    rewritten = perturb.rewrite_by_class(F.col("text"), F.col("s.label"), by_label)
    out = scored.withColumn("n", s.score(rewritten))
    return out.select("review_id", F.col("s.label").alias("label"), F.col("n.label").alias("new_label"),
                      (F.col("s.label") != F.col("n.label")).alias("flipped"),
                      F.col("s.confidence").alias("confidence"),
                      F.col("n.confidence").alias("new_confidence"))


def text_robustness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flip rate and confidence shift under sentiment swaps and negation removal."""
    clean = clean_texts(_reviews(spark, tables_dir))
    noises = {
        "polarity_swap": lambda t, _id: rewrite.token_swap(t, rewrite.POLARITY_SWAPS)[0],
        "remove_negations": lambda t, _id: rewrite.remove_tokens(t, rewrite.NEGATIONS)[0],
    }
    return perturb.robustness_sweep(clean, audit_text_scorer(), "review_id", "text", noises)


def robustness_sweep(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Flip rate and confidence shift under each of the three word-level noises.

    Polarity swaps, negation removal and keyed typos are applied to the full
    text of every clean review, each variant is truncated and rescored, and
    all variants of a review are scored in the same pass.
    """
    clean = clean_texts(_reviews(spark, tables_dir))
    noises = {
        "polarity_swap": lambda t, _id: rewrite.token_swap(t, rewrite.POLARITY_SWAPS)[0],
        "remove_negations": lambda t, _id: rewrite.remove_tokens(t, rewrite.NEGATIONS)[0],
        "typos": lambda t, rid: rewrite.inject_typos(t, rid, seed=seed)[0],
    }
    return perturb.robustness_sweep(clean, audit_text_scorer(), "review_id", "text", noises)


def stack_results(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The selected example reviews of two selections stacked, duplicates kept.

    ``selection`` names where a row comes from: the two most confident per
    predicted label, or the seeded pick per (truth, correct) cell. A review
    chosen by both appears twice.
    """
    top = top_confident_per_class(spark, tables_dir).select(
        F.lit("top_confident").alias("selection"), "review_id", "label", "confidence")
    picks = confusion_examples(spark, tables_dir, seed).select(
        F.lit("confusion_example").alias("selection"), "review_id", "label", "confidence")
    return top.unionByName(picks)


def typo_robustness(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Flip rate and confidence shift when keyed typos are injected."""
    clean = clean_texts(_reviews(spark, tables_dir))
    noises = {"typos": lambda t, rid: rewrite.inject_typos(t, rid, seed=seed)[0]}
    return perturb.robustness_sweep(clean, audit_text_scorer(), "review_id", "text", noises)


# ---------------------------------------------------------------- local surrogates

def text_neighbourhood(spark: SparkSession, tables_dir: str, num_samples: int = 100,
                       seed: int = SEED) -> DataFrame:
    """One hundred word-deletion variants of every clean review, with weights.

    Sample 0, the text itself, also has ``words``: the word behind each position of all masks.
    """
    from glassbox.operators import surrogate
    clean = clean_texts(_reviews(spark, tables_dir), max_chars=512)
    nb = surrogate.text_neighbourhood(clean, "review_id", "text", num_samples, 512, seed)
    return nb.select(F.col("id").alias("review_id"), "sample", "words", "mask", "n_kept", "text", "weight")


def lime_text(spark: SparkSession, tables_dir: str, num_samples: int = 100, seed: int = SEED) -> DataFrame:
    """Word weights explaining the audit scorer's label of every clean review."""
    from glassbox.operators import surrogate
    clean = clean_texts(_reviews(spark, tables_dir), max_chars=512)
    out = surrogate.lime_text(clean, audit_text_scorer(), "review_id", "text", num_samples, 10, 512, seed)
    return out.withColumnRenamed("id", "review_id").withColumnRenamed("feature", "word")


def word_influence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word of the clean reviews with the mean change of the audit scorer when it is deleted."""
    clean = clean_texts(_reviews(spark, tables_dir), max_chars=512)
    # Texts come cut, and a character can be two in lower case, so the scorer must not cut at 512.
    scorer = LexiconScorer(AUDIT_POSITIVE, AUDIT_NEGATIVE, max_chars=1024, scale=2.0)
    return influence.word_influence(clean, scorer, "review_id", "text", max_chars=512)


def review_csv_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all reviews to CSV with header and quoting, read them back with the schema."""
    from glassbox.session import fresh_dir
    from glassbox.sources import csv as csv_io
    out = out_dir or fresh_dir(spark, "reviews-csv")
    rev = _reviews(spark, tables_dir)
    csv_io.write_csv(rev, out)
    return csv_io.read_csv(spark, out, rev.schema)
