"""Quality rules for texts: fixed limits, and robust outliers among documents of one origin.

Each document has a vector of statistics, transformed so that they vary evenly around
their usual value. For each language and source, the minimum covariance determinant
method finds the centre and spread of the most compact three quarters of the documents:
it takes the documents nearest to the last estimate, estimates anew from those, and so
on, which never enlarges the determinant. A document far from the centre in that spread
is rejected, so a source may have its own style, but no document may stray from it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glassbox.llm.text_columns import WHITE, count_of, words_of
from glassbox.session import fresh_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
CENTRAL_SHARE = 0.75
STEPS = 4
# By so much the spread of the central three quarters of normal vectors of four falls short of the spread of all.
CENTRAL_CORRECTION = 1.486
# Squared distance above which a document is rejected: a normal vector of four passes it once in a million times.
MOST_DISTANCE = 33.377
# Each group's variances get this share of those over the whole corpus. Statistics that are 0 for most documents
# have no spread of their own among the central ones, and any other value would be infinitely far.
CORPUS_SHARE = 0.1
LEAST_VARIANCE = 1e-6
# Documents of one origin are dealt to so many tasks where they meet its estimates.
SALTS = 64
SMOOTHING = 20.0
VECTOR = ("x0", "x1", "x2", "x3")
PAIRS = [(i, j) for i in range(len(VECTOR)) for j in range(i + 1)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts on which the rules rest, for each row of ``docs``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in five-word sequences that the text has twice or
    more) and ``n_capitals``. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    counted = docs.select("doc_id", "lang", "source", words_of(text).alias("words"), lines.alias("lines"),
                          F.char_length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
                          count_of(text, SYMBOLS).alias("n_symbols"), count_of(text, string.ascii_uppercase).alias("n_capitals"))
    hashed = counted.select("doc_id", "lang", "source", "word_chars", "n_symbols", "n_capitals", F.size("words").cast("long").alias("n_words"),
                            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                            F.transform("words", lambda word: F.xxhash64(word)).alias("words"))
    at = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = hashed.withColumn("windows", F.transform(at, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).drop("words")
    placed = F.sort_array(F.transform("windows", lambda value, i: F.struct(value.alias("value"), i.alias("i"))))
    several = F.size(F.array_distinct("windows")) < F.size("windows")
    windows = windows.withColumn("placed", F.when(several, placed)).drop("windows")
    same = F.filter("placed", lambda w, k: (w["value"] == F.get("placed", k - 1)["value"]) | (w["value"] == F.get("placed", k + 1)["value"]))
    covered = F.aggregate(
        F.sort_array(F.transform(same, lambda w: w["i"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, i: F.struct((seen["n"] + i + WINDOW - F.greatest(seen["end"], i)).alias("n"), (i + WINDOW).alias("end")), lambda seen: seen["n"])
    return windows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def judge_outliers(docs: DataFrame) -> DataFrame:
    """``text_statistics`` with ``base_failed``, ``distance`` (squared) and ``kept``.

    Documents of a null language or source form groups of their own. Estimates rest on all
    documents with a word.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "outliers")
    origin = F.concat_ws("|", *[F.coalesce(F.concat(F.lit("="), c), F.lit("-")) for c in ("lang", "source")])
    salt = F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(SALTS)).cast("int")
    text_statistics(docs).withColumns({"origin": origin, "salt": salt} | _vector()).write.parquet(f"{folder}/statistics")
    rows = spark.read.parquet(f"{folder}/statistics")

    worded = rows.where("n_words > 0").select("origin", "salt", *VECTOR)
    overall = worded.agg(*[F.var_pop(x) for x in VECTOR]).first()
    floors = [max(CORPUS_SHARE * (variance or 0.0), LEAST_VARIANCE) for variance in overall]
    # The first centre are the medians; every direction counts alike.
    spread = worded.groupBy("origin").agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}") for i, x in enumerate(VECTOR)])
    spread = spread.select("*", *[F.lit(float(i == j)).alias(f"l{i}{j}") for i, j in PAIRS])
    for step in range(STEPS):
        near = worded.join(_salted(spread), ["origin", "salt"]).select("origin", "salt", *VECTOR, _distance().alias("distance"))
        central = near.groupBy("origin").agg(F.percentile_approx("distance", CENTRAL_SHARE).alias("most"))
        near = near.join(_salted(central), ["origin", "salt"]).where("distance <= most")
        _estimated(near, floors).write.parquet(f"{folder}/spread{step}")
        spread = spark.read.parquet(f"{folder}/spread{step}")

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = rows.join(_salted(spread), ["origin", "salt"], "left").withColumns({"base_failed": failed, "distance": _distance()})
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MOST_DISTANCE)
    return judged.withColumn("kept", kept).select(*[c for c in rows.columns if c not in ("origin", "salt", *VECTOR)], "base_failed", "distance", "kept")


def _vector() -> dict[str, Column]:
    """Word length as a logarithm; rates of symbols, capitals and repeats as square roots. Short texts are drawn to usual values."""
    total = F.col("n_words") + SMOOTHING
    rates = [F.sqrt((F.col(count) + usual * SMOOTHING) / total) for count, usual in (("n_symbols", 0.0), ("n_capitals", 0.2), ("n_repeat_words", 0.0))]
    return dict(zip(VECTOR, (F.log((F.col("word_chars") + 5.0 * SMOOTHING) / total), *rates), strict=True))


def _distance() -> Column:
    """Squared Mahalanobis distance, by forward substitution in the Cholesky factor ``l``."""
    solved: list[Column] = []
    for i, x in enumerate(VECTOR):
        rest = F.col(x) - F.col(f"m{i}")
        for j, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{j}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _salted(estimates: DataFrame) -> DataFrame:
    """The one row of each origin, copied for every salt."""
    return estimates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _estimated(near: DataFrame, floors: list[float]) -> DataFrame:
    """Centre and Cholesky factor of the covariance for each origin; ``floors`` are added to the variances."""
    moments = near.groupBy("origin").agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(VECTOR)],
        *[F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i, j in PAIRS])
    for i, j in PAIRS:
        value = CENTRAL_CORRECTION * F.col(f"c{i}{j}") + (floors[i] if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        moments = moments.withColumn(f"l{i}{j}", F.sqrt(value) if i == j else value / F.col(f"l{j}{j}"))
    return moments.select("origin", *[f"m{i}" for i in range(len(VECTOR))], *[f"l{i}{j}" for i, j in PAIRS])
