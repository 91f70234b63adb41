"""Scorers: the model contract every explainer relies on.

A scorer adds predictions to a DataFrame and keeps every row and column.
Three families exist:

* text scorers map a text Column to ``struct<z, label, confidence,
  p_positive>``;
* tabular scorers add a class-1 probability column ``p`` computed from
  named feature columns, so explainers can overwrite a feature and rescore;
* tensor scorers map an ``array<double>`` Column to logits and gradients.

The fixed formula scorers below are plain Spark expressions: they stay in
whole-stage code generation and are reproducible in SQL, which makes them
useful as audit baselines and in tests. User models plug in through
``ModelScorer`` (MLlib) or ``BatchTextScorer`` (an Arrow-batched Python
function).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from glassbox.functions.arrays import bind
from glassbox.functions.text import WHITE_SPACE_CHARS, token_matches, truncate
from glassbox.session import ship_package

TEXT_SCORE_TYPE = "struct<z:int,label:string,confidence:double,p_positive:double>"
SPACED = {ord(c): " " for c in WHITE_SPACE_CHARS}


# --------------------------------------------------------------------------
# Text scorers
# --------------------------------------------------------------------------

class LexiconScorer:
    """Sentiment from counts of positive and negative words.

    Over the lower-cased white-space tokens of the first ``max_chars``
    characters, ``z = #positive - #negative``. The label is POSITIVE when
    ``z > 0``, else NEGATIVE, with confidence ``1 / (1 + exp(-|z| / scale))``.
    Tokens keep attached punctuation, so ``good.`` is not ``good``.
    """

    def __init__(self, positive: Iterable[str], negative: Iterable[str],
                 max_chars: int = 512, scale: float = 2.0):
        self.positive = list(positive)
        self.negative = list(negative)
        self.max_chars = max_chars
        self.scale = scale
        self._values = {**dict.fromkeys(self.negative, -1), **dict.fromkeys(self.positive, 1)}

    def z(self, text) -> Column:
        """Positive minus negative whole-token matches of the lower-cased text.

        The listed words are found in one scan (``token_matches``); the few
        matches are then counted per list. A word in both lists counts as
        positive.
        """
        low = F.lower(truncate(text, self.max_chars))
        positive = list(dict.fromkeys(self.positive))
        negative = [w for w in dict.fromkeys(self.negative) if w not in set(positive)]
        pos = F.array(*[F.lit(w) for w in positive]).cast("array<string>")
        neg = F.array(*[F.lit(w) for w in negative]).cast("array<string>")

        def count(found):
            return (F.size(F.filter(found, lambda x: F.array_contains(pos, x)))
                    - F.size(F.filter(found, lambda x: F.array_contains(neg, x))))

        return bind(token_matches(low, positive + negative), count).cast("int")

    def score(self, text) -> Column:
        z = self.z(text)
        return self.from_z(z)

    def reads(self, word: Column) -> Column:
        """Whether deleting ``word``, a run of letters, digits and underscores, can change a score.

        Separators stay when a word is deleted, so only a listed word that stood alone can be lost,
        and none can come up. That doesn't hold if a listed word has other characters in it.
        """
        return word.isin([*self.positive, *self.negative]) if self._lists_words() else F.lit(True)

    def _lists_words(self) -> bool:
        return all(re.fullmatch(r"\w+", w) for w in [*self.positive, *self.negative])

    def adds_up_words(self, max_chars: int) -> bool:
        """Whether ``z`` of a text of up to ``max_chars`` characters without some words is the sum of ``word_values`` of the others.

        Each word must count by itself, and a deletion must not bring words into view that were cut off.
        """
        return self._lists_words() and max_chars <= self.max_chars

    def word_values(self, text: str) -> dict[str, int]:
        """What each listed word of ``text``, as it is written there, adds to ``z``."""
        values = {}
        for token in text.translate(SPACED).split(" "):
            value = self._values.get(token.lower())
            if value:
                values[token] = values.get(token, 0) + value
        return values

    def p_positive_batch(self, texts) -> "np.ndarray":
        """The same scorer over a Python batch of texts: P(POSITIVE) per text.

        Used where texts are generated inside a Python task (LIME variants),
        so they can be scored where they are made. Tokens are split on the
        same white-space set as the Spark expression.
        """
        positive = set(self.positive)
        negative = set(self.negative) - positive
        z = np.empty(len(texts), dtype=np.float64)
        for i, t in enumerate(texts):
            toks = t[:self.max_chars].lower().translate(SPACED).split(" ")
            z[i] = sum(1 for w in toks if w in positive) - sum(1 for w in toks if w in negative)
        return self.p_positive_of(z)

    def p_positive_of(self, z: "np.ndarray") -> "np.ndarray":
        """P(POSITIVE) of texts with the given ``z``."""
        conf = 1.0 / (1.0 + np.exp(-np.abs(z) / self.scale))
        return np.where(z > 0, conf, 1.0 - conf)

    def from_z(self, z: Column) -> Column:
        def fields(v):
            label = F.when(v > 0, "POSITIVE").when(v.isNotNull(), "NEGATIVE")
            conf = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(v) / F.lit(self.scale)))
            p_pos = F.when(v > 0, conf).otherwise(F.lit(1.0) - conf)
            return F.struct(v.cast("int").alias("z"), label.alias("label"),
                            conf.alias("confidence"), p_pos.alias("p_positive"))

        return bind(z, fields)


# Positive and negative words of the audit lexicon scorer.
AUDIT_POSITIVE = ["good", "great", "love", "best", "perfect"]
AUDIT_NEGATIVE = ["bad", "poor", "hate", "worst", "not"]


def audit_text_scorer() -> LexiconScorer:
    """The fixed lexicon scorer used by the review audit jobs."""
    return LexiconScorer(AUDIT_POSITIVE, AUDIT_NEGATIVE, max_chars=512, scale=2.0)


class BatchTextScorer:
    """Wrap a Python batch function ``list[str] -> (labels, scores)``.

    The function runs on executors over Arrow batches (``pandas_udf``), so a
    user's own model is loaded once per Python worker and fed many texts per
    call. ``scores`` are confidences of the returned labels.
    """

    def __init__(self, predict: Callable[[list[str]], tuple[Sequence[str], Sequence[float]]],
                 max_chars: int | None = 512):
        self.predict = predict
        self.max_chars = max_chars

    def p_positive_batch(self, texts) -> "np.ndarray":
        """P(POSITIVE) per text, calling the wrapped function once for the batch."""
        import numpy as np

        cut = [t if self.max_chars is None else t[:self.max_chars] for t in texts]
        labels, scores = self.predict(cut)
        scores = np.asarray(scores, dtype=np.float64)
        positive = np.array([str(lab).upper() == "POSITIVE" for lab in labels])
        return np.where(positive, scores, 1.0 - scores)

    def score(self, text) -> Column:
        predict = self.predict
        ship_package(SparkSession.active())

        @F.pandas_udf(TEXT_SCORE_TYPE)
        def _score(texts: pd.Series) -> pd.DataFrame:
            mask = texts.notna()
            labels, scores = predict(texts[mask].tolist()) if mask.any() else ([], [])
            out = pd.DataFrame({"z": pd.array([None] * len(texts), dtype="Int32"),
                                "label": pd.Series([None] * len(texts), dtype=object),
                                "confidence": float("nan"), "p_positive": float("nan")})
            lab = pd.Series(list(labels), index=texts.index[mask], dtype=object).str.upper()
            sc = pd.Series(list(scores), index=texts.index[mask], dtype=float)
            out.loc[mask, "label"] = lab
            out.loc[mask, "confidence"] = sc
            out.loc[mask, "p_positive"] = sc.where(lab == "POSITIVE", 1.0 - sc)
            return out

        col = text if self.max_chars is None else truncate(text, self.max_chars)
        return _score(col)


class LoadedTextScorer:
    """Score texts with a model that each Python worker loads once.

    ``load`` takes no arguments and returns a function from a list of texts to their probabilities
    of POSITIVE. It is called on the executors, once in each worker process, so the model itself never
    travels. Texts are cut to ``max_chars`` and handed over up to ``batch_size`` at a time.
    """

    def __init__(self, load: Callable[[], Callable[[list[str]], Sequence[float]]], max_chars: int | None = 512, batch_size: int = 64):
        ship_package(SparkSession.active())

        def make_predict():
            predict = load()
            return lambda texts: np.asarray(predict([str(t) for t in texts]), dtype=np.float64)

        self.max_chars = max_chars
        self._p = predict_batch_udf(make_predict, return_type=DoubleType(), batch_size=batch_size)

    def score(self, text) -> Column:
        """``struct<z, label, confidence, p_positive>``, all NULL for a NULL text; ``z`` always is."""
        text = F.col(text) if isinstance(text, str) else text
        cut = text if self.max_chars is None else truncate(text, self.max_chars)
        p = F.when(text.isNotNull(), self._p(F.coalesce(cut, F.lit(""))))

        def fields(p):
            return F.struct(F.lit(None).cast("int").alias("z"), F.when(p > 0.5, "POSITIVE").when(p.isNotNull(), "NEGATIVE").alias("label"),
                            F.greatest(p, 1 - p).alias("confidence"), p.alias("p_positive"))

        return bind(p, fields)


# --------------------------------------------------------------------------
# Tabular scorers
# --------------------------------------------------------------------------

class ExpressionScorer:
    """Class-1 probability from a Column expression over named features."""

    def __init__(self, features: Sequence[str], probability: Callable[[dict], Column],
                 threshold: float = 0.5):
        self.features = list(features)
        self._probability = probability
        self.threshold = threshold

    def probability(self, cols: dict[str, Column] | None = None) -> Column:
        cols = cols or {}
        return self._probability({f: cols.get(f, F.col(f)) for f in self.features})

    def transform(self, df: DataFrame, p_col: str = "p") -> DataFrame:
        return df.withColumn(p_col, self.probability())

    def prediction(self, p: Column) -> Column:
        return F.when(p > self.threshold, 1).otherwise(0)


class RuleScorer(ExpressionScorer):
    """A decision list: the probability of the first rule whose conditions all hold.

    ``conditions`` maps names to a feature and a test of its value; a NULL value fails every
    test. ``rules`` are pairs of condition names and a probability, ``otherwise`` is that of
    rows that no rule covers. What a row's score depends on is thus a few yes-or-no
    answers, its *outcome*: bit ``k`` is set if condition ``k`` holds. Explainers can
    reduce a whole table to counts per outcome.
    """

    def __init__(self, conditions: dict[str, tuple[str, Callable[[Column], Column]]],
                 rules: Sequence[tuple[Sequence[str], float]], otherwise: float, threshold: float = 0.5):
        self.conditions = conditions
        bits = {name: 1 << k for k, name in enumerate(conditions)}
        self.rules = [(sum(bits[name] for name in names), p) for names, p in rules]
        self.otherwise = otherwise
        super().__init__(dict.fromkeys(feature for feature, _ in conditions.values()), self._expression, threshold)

    def _holds(self, cols: dict[str, Column]) -> list[Column]:
        return [F.coalesce(test(cols[feature]), F.lit(False)) for feature, test in self.conditions.values()]

    def _expression(self, cols: dict[str, Column]) -> Column:
        holds, out = self._holds(cols), F.lit(self.otherwise)
        for needed, p in reversed(self.rules):
            every = reduce(and_, (h for k, h in enumerate(holds) if needed >> k & 1), F.lit(True))
            out = F.when(every, p).otherwise(out)
        return out

    def outcome(self, cols: dict[str, Column] | None = None) -> Column:
        """The conditions that hold for a row, one bit each."""
        cols = cols or {f: F.col(f) for f in self.features}
        return sum((F.when(h, 1 << k).otherwise(0) for k, h in enumerate(self._holds(cols))), F.lit(0))

    def outcome_bits(self, features: Iterable[str]) -> int:
        """The bits of an outcome that depend on these features."""
        return sum(1 << k for k, (feature, _) in enumerate(self.conditions.values()) if feature in set(features))

    def outcome_probability(self, outcome: int) -> float:
        return next((p for needed, p in self.rules if outcome & needed == needed), self.otherwise)


def credit_rule_scorer() -> RuleScorer:
    """Fixed credit-risk tree: 0.875 for large loans on overdrawn accounts,
    else 0.75 for terms of four years or more, else 0.125."""
    return RuleScorer(
        {"large": ("credit_amount", lambda v: v > 10000), "overdrawn": ("checking_balance", lambda v: v < 0),
         "long": ("duration_months", lambda v: v >= 48)},
        [(("large", "overdrawn"), 0.875), (("long",), 0.75)], otherwise=0.125)


class ModelScorer:
    """Adapter for a fitted MLlib ``PipelineModel`` or classifier model.

    The model must read the listed feature columns; ``p`` is the class-1
    entry of its probability vector.
    """

    def __init__(self, model, features: Sequence[str], threshold: float = 0.5):
        from pyspark.ml.functions import vector_to_array
        self.model = model
        self.features = list(features)
        self.threshold = threshold
        self._v2a = vector_to_array

    def transform(self, df: DataFrame, p_col: str = "p") -> DataFrame:
        cols = df.columns
        out = self.model.transform(df)
        return out.select(*cols, self._v2a(F.col("probability"))[1].alias(p_col))

    def prediction(self, p: Column) -> Column:
        return F.when(p > self.threshold, 1).otherwise(0)


# --------------------------------------------------------------------------
# Tensor scorers
# --------------------------------------------------------------------------

class CubicTensorScorer:
    """Differentiable two-class scorer on flat vectors.

    With 0-based ``j`` and ``w_j = (j mod 5 - 2) / 2`` the class-1 logit is
    ``sum(w_j x_j + x_j^3)`` and class 0 is its negation; the class-1
    gradient is ``w_j + 3 x_j^2``. The cubic term makes integration rules
    distinguishable, which a linear model cannot do.

    ``logit1``/``logits`` are Spark expressions; ``logits_np`` and
    ``gradient_np`` are the batch callbacks used inside Arrow batches, with
    the same signature a user's own differentiable model would provide.
    """

    n_classes = 2

    @staticmethod
    def weight(j: Column) -> Column:
        return (j % 5 - 2).cast("double") / 2.0

    def logit1(self, x: Column) -> Column:
        terms = F.transform(x, lambda v, j: self.weight(j) * v + v * v * v)
        return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)

    def logits(self, x: Column) -> Column:
        l1 = self.logit1(x)
        return F.array(-l1, l1)

    @staticmethod
    def _w(d: int):
        import numpy as np
        return ((np.arange(d) % 5) - 2) / 2.0

    def logits_np(self, X):
        import numpy as np
        l1 = X @ self._w(X.shape[1]) + (X ** 3).sum(axis=1)
        return np.stack([-l1, l1], axis=1)

    def gradient_np(self, X, target):
        """Gradient of the target-class logit at each row of ``X``."""
        import numpy as np
        g = self._w(X.shape[1])[None, :] + 3.0 * X * X
        sign = np.where(np.asarray(target) == 1, 1.0, -1.0)
        return g * sign[:, None]
