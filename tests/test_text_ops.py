"""Text expressions and perturbations on small hand-made rows, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from glassbox.functions import text
from glassbox.operators import surrogate
from glassbox.operators.scorers import AUDIT_NEGATIVE, AUDIT_POSITIVE, LexiconScorer, audit_text_scorer
from glassbox.plans import reviews

ODD_TEXTS = [
    (1, "Good movie. Not bad at all"),
    (2, ""),
    (3, "   \t\n "),
    (4, None),
    (5, "GREAT　great love it!"),
    (6, "I didn't like it, never again"),
    (7, "  leading and trailing  "),
]


def frame(spark, rows=ODD_TEXTS):
    return spark.createDataFrame(rows, "id long, text string")


def test_word_count_matches_python_split(spark):
    got = dict(frame(spark).select("id", text.word_count("text")).collect())
    for i, t in ODD_TEXTS:
        assert got[i] == (None if t is None else len(t.split()))


def test_tokens_match_python_split(spark):
    got = dict(frame(spark).select("id", text.tokens("text")).collect())
    for i, t in ODD_TEXTS:
        assert got[i] == (None if t is None else t.split())


def test_has_content(spark):
    got = dict(frame(spark).select("id", text.has_content("text")).collect())
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True, 7: True}


def test_lexicon_scorer_counts_whole_lower_cased_tokens(spark):
    s = audit_text_scorer().score(F.col("text"))
    got = {r[0]: (r[1], r[2]) for r in frame(spark).select("id", s["z"], s["label"]).collect()}
    # 'good' counts, 'not' counts, 'bad' counts; punctuation-attached 'movie.' is a token of its own.
    assert got[1] == (-1, "NEGATIVE")
    assert got[2] == (0, "NEGATIVE")
    # Full-width and no-break spaces separate tokens; GREAT lower-cases to great.
    assert got[5] == (3, "POSITIVE")
    assert got[4] == (None, None)


def test_word_deletion_neighbourhood(spark):
    import re

    from glassbox.operators.surrogate import text_neighbourhood

    rows = [(1, "the film was good, the plot was not"), (2, "été à Paris: très bien!"), (3, "..."),
            (4, None), (5, "word")]
    df = spark.createDataFrame(rows, "id long, text string")
    nb = text_neighbourhood(df.repartition(3), "id", "text", num_samples=20, seed=5)
    out = nb.collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["id"], []).append(r)
    # Texts with no word characters, and NULL texts, give no rows.
    assert set(by_id) == {1, 2, 5}
    for rid, variants in by_id.items():
        original = dict(rows)[rid]
        assert sorted(v["sample"] for v in variants) == list(range(20))
        words = next(v["words"] for v in variants if v["sample"] == 0)
        assert all(v["words"] is None for v in variants if v["sample"] > 0)
        for v in variants:
            removed = {w for w, m in zip(words, v["mask"]) if not m}
            assert v["n_kept"] == len(words) - len(removed)
            if v["sample"] == 0:
                assert v["text"] == original and not removed and v["weight"] == 1.0
            else:
                assert 1 <= len(removed) <= len(words)
                pieces = re.findall(r"(\w+|\W+)", original)
                assert v["text"] == "".join(p for p in pieces if p not in removed)
    again = sorted((r["id"], r["sample"], r["text"]) for r in
                   text_neighbourhood(df.coalesce(1), "id", "text", num_samples=20, seed=5).collect())
    assert again == sorted((r["id"], r["sample"], r["text"]) for r in out)


def test_lime_text_ranks_the_planted_word_first(spark):
    from glassbox.operators.surrogate import lime_text

    # Made-up reviews: one sentiment word planted among neutral words.
    rows = [(1, "the plot moved slowly but the ending was great and the music fine"),
            (2, "a long film with poor pacing through the middle section of it"),
            (3, "great")]
    df = spark.createDataFrame(rows, "id long, text string")
    out = lime_text(df, audit_text_scorer(), "id", "text", num_samples=100, num_features=5).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r["id"], []).append(r)
    assert all(len(v) <= 5 for v in by_id.values())
    top1 = max(by_id[1], key=lambda r: abs(r["weight"]))
    assert (top1["feature"], top1["class"]) == ("great", 1) and top1["weight"] > 0
    top2 = max(by_id[2], key=lambda r: abs(r["weight"]))
    assert (top2["feature"], top2["class"]) == ("poor", 0) and top2["weight"] > 0
    assert [r["feature"] for r in by_id[3]] == ["great"]


def test_lexicon_scorer_with_shared_and_special_words(spark):
    from glassbox.operators.scorers import LexiconScorer

    scorer = LexiconScorer(["good", "a+b", "good"], ["good", "bad"])
    rows = [(1, "good a+b bad\tbad"), (2, "GOOD good　good"), (3, "aab a+b. bad,"), (4, None), (5, "")]
    got = dict(spark.createDataFrame(rows, "id long, text string")
               .select("id", scorer.z(F.col("text"))).collect())
    # 'good' is in both lists and counts as positive; 'a+b' matches literally.
    assert got == {1: 0, 2: 3, 3: 0, 4: None, 5: 0}


class ExpressionOnly:
    """The audit scorer seen only through its Spark expression."""

    def __init__(self, scorer):
        self.scorer = scorer

    def score(self, text):
        return self.scorer.score(text)


def test_lime_text_paths_agree(spark):
    from glassbox.operators.surrogate import lime_text

    rows = [(1, "the plot moved slowly but the ending was great and the music fine"),
            (2, "not bad, not good: the best of a poor year"), (3, "great"), (4, "?!")]
    df = spark.createDataFrame(rows, "id long, text string")
    in_task = lime_text(df, audit_text_scorer(), "id", "text", num_samples=60, num_features=4).collect()
    as_rows = lime_text(df, ExpressionOnly(audit_text_scorer()), "id", "text", num_samples=60,
                        num_features=4).collect()

    def key(r):
        return (r["id"], r["class"], r["feature"])

    a, b = sorted(in_task, key=key), sorted(as_rows, key=key)
    assert [key(r) for r in a] == [key(r) for r in b]
    for x, y in zip(a, b):
        assert abs(x["weight"] - y["weight"]) < 1e-9 and abs(x["r2"] - y["r2"]) < 1e-9


def test_python_lexicon_scorer_matches_spark_on_reviews(spark, sf001, data_root):
    import os

    import numpy as np

    scorer = audit_text_scorer()
    for folder in (sf001, os.path.join(data_root, "odd")):
        rev = spark.read.parquet(f"{folder}/reviews.parquet").where(F.col("text").isNotNull())
        rows = rev.select("text", scorer.score(F.col("text"))["p_positive"].alias("p")).collect()
        got = scorer.p_positive_batch([r["text"] for r in rows])
        assert np.allclose(got, [r["p"] for r in rows], rtol=0, atol=1e-12)


def test_counterfactuals_match_plain_string_replacement(spark, sf0001):
    rules = {"POSITIVE": [], "NEGATIVE": []}
    sets = {"to_negative": "POSITIVE", "to_positive": "NEGATIVE"}
    for r in spark.read.parquet(f"{sf0001}/rewrite_rules.parquet").orderBy("ordinal", "rule_id").collect():
        if r["rule_set"] in sets and r["find_text"]:
            rules[sets[r["rule_set"]]].append((r["find_text"], r["replace_text"] or ""))
    scorer = audit_text_scorer()
    texts = {r["review_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/reviews.parquet").collect()}
    found = reviews.counterfactual_flip(spark, sf0001).collect()
    assert found and any(r["flipped"] for r in found)
    for r in found:
        text = texts[r["review_id"]]
        for find, replacement in rules[r["label"]]:
            text = text.replace(find, replacement)
            text = text.replace(find[:1].upper() + find[1:], replacement[:1].upper() + replacement[1:])
        p = scorer.p_positive_batch([text])[0]
        assert r["new_label"] == ("POSITIVE" if p > 0.5 else "NEGATIVE")
        assert r["flipped"] == (r["label"] != r["new_label"])


class WholeTexts:
    """A scorer that can only score texts, not words."""

    def __init__(self, scorer):
        self.p_positive_batch = scorer.p_positive_batch


class NoTexts(LexiconScorer):
    def p_positive_batch(self, texts):
        raise AssertionError("a scorer that adds up words needs no texts of variants")


@pytest.mark.parametrize("classes", ["predicted", "both"])
def test_surrogates_from_words_equal_those_from_texts(spark, classes):
    # Made-up reviews: capitals, attached punctuation, wide spaces, no listed word, more words than features, no word.
    texts = ["Good good, not\u3000good-bad GREAT\nday", "caf\u00e9 good\u00a0bad", "nothing to see", "...", "worst",
             "love it, " + " ".join(f"w{k} bad{k % 3}" for k in range(30)) + " not best"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    scorer = NoTexts(AUDIT_POSITIVE, AUDIT_NEGATIVE)

    def fits(by):
        rows = surrogate.text_surrogates(df, by, "id", "text", num_samples=40, num_features=5, classes=classes).collect()
        return {(r["id"], r["class"], r.feature): (r.weight, r.intercept, r.r2) for r in rows}

    found, want = fits(scorer), fits(WholeTexts(LexiconScorer(AUDIT_POSITIVE, AUDIT_NEGATIVE)))
    assert found.keys() == want.keys() and {k[0] for k in found} == {0, 1, 2, 4, 5}
    assert all(found[k] == pytest.approx(want[k], abs=1e-12) for k in want)
    assert any(w for w, *_ in found.values()) and not any(w for k, (w, *_) in found.items() if k[0] == 2)


def test_masks_drawn_together_are_those_drawn_alone():
    lengths = [3, 1, 3, 90, 3, 90]
    drawn = list(surrogate._drawn_texts(range(6), lengths, 250, 5))
    assert sorted(i for rows, *_ in drawn for i in rows) == list(range(6))
    assert all(masks.size <= surrogate.DRAWN_TOGETHER for _, masks, _ in drawn)
    for rows, masks, kept in drawn:
        for i, own, n in zip(rows, masks, kept):
            alone, _ = surrogate._deletion_masks([i], lengths[i], 250, 5)
            assert (own == alone[0]).all() and (own.sum(axis=1) == n).all() and own[0].all() and not own[1:].all(axis=1).any()


def test_words_are_counted_once_for_all_bins(spark, sf0001):
    plan = reviews.right_closed_bins(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1
