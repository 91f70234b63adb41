"""Local surrogate explanations (LIME) for texts and images.

A neighbourhood of perturbed copies is drawn per explained row with keyed
hashes, scored, weighted by proximity, and a weighted ridge regression of
the class probability on the binary masks is fitted per row and class.

The task that holds a text or an image draws, scores and fits its variants, so
only coefficients leave it. A scorer that adds up words needs no text of a variant,
only the words it keeps. A text scorer that exists only as a Spark expression
scores variant rows instead; then one probability per variant is shuffled to the fit.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.arrays import broadcast_scalar
from glassbox.functions.hashing import GOLDEN, mix64, py_keyed_stream, py_keyed_streams, unit_interval
from glassbox.functions.text import WORD_CHARS, truncate
from glassbox.operators.fanout import spread, spread_once
from glassbox.session import ship_package

WORD = f"[{WORD_CHARS}]+"
PIECE = f"([{WORD_CHARS}]+|[^{WORD_CHARS}]+)"


# ---------------------------------------------------------------- ridge

def weighted_ridge(Z: np.ndarray, y: np.ndarray, w: np.ndarray, alpha: float):
    """Minimise ``sum w (y - a - Z b)^2 + alpha |b|^2`` with an unpenalised intercept.

    Returns (coefficients, intercept, weighted R^2).
    """
    sw = w.sum()
    zm = (w[:, None] * Z).sum(axis=0) / sw
    ym = float((w * y).sum() / sw)
    Zc = Z - zm
    A = Zc.T @ (w[:, None] * Zc) + alpha * np.eye(Z.shape[1])
    b = Zc.T @ (w * (y - ym))
    beta = np.linalg.solve(A, b) if Z.shape[1] else np.zeros(0)
    intercept = ym - float(zm @ beta)
    pred = Z @ beta + intercept
    ss_tot = float((w * (y - ym) ** 2).sum())
    r2 = 1.0 - float((w * (y - pred) ** 2).sum()) / ss_tot if ss_tot > 0 else 0.0
    return beta, intercept, r2


SURROGATE_SCHEMA = "id {id_type}, class int, feature string, weight double, intercept double, r2 double"


# ---------------------------------------------------------------- text

# Masks of several texts are drawn together, up to this many words of variants: few enough for a processor's cache.
DRAWN_TOGETHER = 40_000


def _deletion_masks(ids, d: int, num_samples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep-masks (texts x samples x words) and kept counts of the variants of texts with ``d`` words.

    Sample 0 keeps everything. Sample s >= 1 removes ``k = 1 + floor(u_s d)``
    distinct words; the removed words are the k of smallest rank, word j's
    rank being ``mix64(b_s + j G)``. ``u_s`` and ``b_s`` are element s of the
    keyed streams (seed, "lime_count", id) and (seed, "lime_word", id).
    """
    u = unit_interval(py_keyed_streams(num_samples, ids, seed, "lime_count"))
    bases = py_keyed_streams(num_samples, ids, seed, "lime_word")
    k = np.minimum(1 + np.floor(u * d).astype(np.int64), d)
    with np.errstate(over="ignore"):
        ranks = mix64(bases[..., None] + np.arange(d, dtype=np.uint64) * np.uint64(GOLDEN))
    # No two words of a sample share a rank, so the k-th smallest parts removed words from kept ones.
    masks = ranks > np.take_along_axis(np.sort(ranks, axis=-1), k[..., None] - 1, axis=-1)
    k[:, 0], masks[:, 0] = 0, True
    return masks, (d - k).astype(np.int32)


def _drawn_texts(ids, n_words, num_samples: int, seed: int):
    """(rows, masks, kept counts) for texts with equally many words, a few texts at a time."""
    n_words = np.asarray(n_words)
    order = np.argsort(n_words, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(n_words[order])) + 1):
        d = int(n_words[rows[0]]) if len(rows) else 0
        step = max(1, DRAWN_TOGETHER // (num_samples * max(d, 1)))
        for at in range(0, len(rows), step):
            some = rows[at:at + step]
            yield some, *_deletion_masks([ids[i] for i in some], d, num_samples, seed)


def _merged(batches, min_rows: int = 10_000):
    """Arrow batches of at least ``min_rows`` rows, as each one that leaves a task has a cost of its own."""
    import pyarrow as pa

    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += batch.num_rows
        if n >= min_rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, n = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _string_lists(column):
    """An Arrow column of string lists as Python lists, with the position of each list's start in all strings, and these."""
    edges, flat = column.offsets.to_numpy(), column.values
    strings = flat.to_numpy(zero_copy_only=False)
    return [strings[a:b].tolist() for a, b in zip(edges, edges[1:])], edges, flat


def _piece_words(words, pieces) -> np.ndarray:
    """The position in ``words`` of each piece of a text; separators get ``len(words)``."""
    position = {w: j for j, w in enumerate(words)}
    return np.array([position.get(p, len(words)) for p in pieces], dtype=np.int64)


def _kept_pieces(words, pieces, masks: np.ndarray) -> np.ndarray:
    """Which pieces each variant of a text keeps: those of its kept words and all separators."""
    return np.concatenate([masks, np.ones((len(masks), 1), dtype=bool)], axis=1).take(_piece_words(words, pieces), axis=1)


def _variant_batches(batches, num_samples: int, seed: int):
    """Arrow batches of variant rows: id, sample, words (sample 0 only), mask, n_kept, text.

    Arrow strings lie one after the other, so the kept pieces of a variant, taken in order, are its text.
    """
    import pyarrow as pa

    def edges(lengths):
        return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)

    for batch in batches:
        ids, (words, *_) = batch.column("id").to_pylist(), _string_lists(batch.column("words"))
        pieces, starts, flat = _string_lists(batch.column("_pieces"))
        for rows, masks, kept in _drawn_texts(ids, [len(w) for w in words], num_samples, seed):
            n, d = len(rows) * num_samples, masks.shape[2]
            taken, counts = [], []
            for i, own in zip(rows, masks):
                keep = _kept_pieces(words[i], pieces[i], own)
                taken.append(keep.nonzero()[1] + starts[i])
                counts.append(np.count_nonzero(keep, axis=1))
            found = flat.take(pa.array(np.concatenate(taken)))
            _, piece_edges, characters = found.buffers()
            text_edges = np.frombuffer(piece_edges, np.int32)[edges(np.concatenate(counts))] if len(found) else np.zeros(n + 1, np.int32)
            source = np.repeat(rows, num_samples)
            sample = np.tile(np.arange(num_samples, dtype=np.int32), len(rows))
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(source)), pa.array(sample),
                batch.column("words").take(pa.array(source, mask=sample > 0)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * np.int32(d)), pa.array(masks.ravel())),
                pa.array(kept.ravel()), pa.StringArray.from_buffers(n, pa.py_buffer(text_edges), characters),
            ], names=["id", "sample", "words", "mask", "n_kept", "text"])


def text_neighbourhood(df: DataFrame, id_col: str, text_col: str, num_samples: int = 100,
                       max_chars: int = 512, seed: int = 33, kernel_width: float = 25.0) -> DataFrame:
    """Word-deletion variants of each text, with proximity weights.

    Features are the distinct words (letters, digits, underscore) of the
    first ``max_chars`` characters. Sample 0 is the text itself; sample s
    deletes a uniform number 1..d of distinct words, chosen uniformly, at
    every occurrence, keeping the separators. With k words kept the weight
    is ``sqrt(exp(-(100 (1 - sqrt(k/d)))^2 / kernel_width^2))``. Texts
    without words give no rows.

    Spark cuts each text into pieces (words and separators), once per row.
    The variants of a row are then drawn together in an Arrow batch: each
    piece is looked up once in a word index, numpy ranks the words of all
    samples of several texts at once, and the variant rows are written
    straight into Arrow arrays. Rows are spread
    over tasks first, because each becomes ``num_samples`` rows.

    Output: id, sample, words (on sample 0 only, else NULL), mask, n_kept,
    text, weight.
    """
    ship_package(df.sparkSession)
    t = truncate(F.col(text_col), max_chars)
    base = df.select(F.col(id_col).alias("id"), t.alias("_t")).select(
        "id",
        F.array_distinct(F.regexp_extract_all("_t", F.lit(f"({WORD})"), 1)).alias("words"),
        F.regexp_extract_all("_t", F.lit(PIECE), 1).alias("_pieces"))
    base = base.where(F.size("words") > 0)
    id_type = df.schema[id_col].dataType.simpleString()
    schema = (f"id {id_type}, sample int, words array<string>, mask array<boolean>, "
              "n_kept int, text string")

    def run(batches):
        return _merged(_variant_batches(batches, num_samples, seed))

    out = spread_once(base, "id").mapInArrow(run, schema)
    d = F.size("mask")
    dist = F.lit(100.0) * (F.lit(1.0) - F.sqrt(F.col("n_kept") / d))
    weight = F.sqrt(F.exp(-(dist * dist) / F.lit(kernel_width * kernel_width)))
    return out.withColumn("weight", weight)


FIT_TYPE = "array<struct<class:int,feature:string,weight:double,intercept:double,r2:double>>"


def _fit_texts(masks, kept, p, kernel_width, num_features, select_alpha, alpha):
    """Ridge fits of P(POSITIVE) ``p`` (texts x samples) on the masks of texts with equally many words.

    Returns the positions of the fitted words and their weights (texts x words), intercepts and r2.
    ``num_features`` words are chosen by a first fit with ``select_alpha``; both fits share their sums.
    """
    n, _, d = masks.shape
    dist = 100.0 * (1.0 - np.sqrt(kept / d))
    w = np.sqrt(np.exp(-(dist ** 2) / kernel_width ** 2))
    chosen = d if num_features is None else min(d, num_features)
    cols = np.tile(np.arange(chosen), (n, 1))
    beta, intercept, r2 = np.zeros((n, chosen)), p[:, 0].copy(), np.zeros(n)
    # Where all variants of a text score the same, no word has any weight.
    varied = np.flatnonzero((p != p[:, :1]).any(axis=1))
    if not len(varied):
        return cols, beta, intercept, r2
    Z, y, w = masks[varied].astype(np.float64), p[varied], w[varied]
    sw = w.sum(axis=1, keepdims=True)
    zm, ym = (w[:, None] @ Z)[:, 0] / sw, (w * y).sum(axis=1, keepdims=True) / sw
    Z -= zm[:, None]
    y = y - ym
    both = Z.transpose(0, 2, 1) @ np.concatenate([w[..., None] * Z, (w * y)[..., None]], axis=2)
    A, b = both[..., :d], both[..., d:]
    if chosen < d:
        first = np.linalg.solve(A + select_alpha * np.eye(d), b)[..., 0]
        top = np.sort(np.argsort(-np.abs(first), axis=1, kind="stable")[:, :chosen], axis=1)
        each = np.arange(len(varied))[:, None]
        A, b, zm, cols[varied] = A[each[..., None], top[:, :, None], top[:, None]], b[each, top], zm[each, top], top
    found = np.linalg.solve(A + alpha * np.eye(chosen), b)
    explained = (found * (2 * b - A @ found)).sum(axis=(1, 2))
    beta[varied] = found[..., 0]
    intercept[varied] = ym[:, 0] - (zm * beta[varied]).sum(axis=1)
    r2[varied] = explained / (w * y * y).sum(axis=1)
    return cols, beta, intercept, r2


def _of_class(c, beta, intercept):
    """Weights and intercept for class ``c`` (0 or 1): P(NEGATIVE) is 1 - P(POSITIVE), so its fit is the mirror image."""
    return np.where(c == 1, beta, 0.0 - beta), np.where(c == 1, intercept, 1.0 - intercept)


def text_surrogates(df: DataFrame, scorer, id_col: str, text_col: str, num_samples: int = 100,
                    num_features: int | None = 10, max_chars: int = 512, seed: int = 33,
                    classes: str = "predicted", select_alpha: float = 0.01, alpha: float = 1.0,
                    kernel_width: float = 25.0) -> DataFrame:
    """Weighted ridge fits of class probability on word-deletion masks, per text.

    ``classes`` is ``"predicted"`` (the scorer's label of the truncated
    original: 1 POSITIVE, 0 NEGATIVE) or ``"both"``. With ``num_features``
    the words are the largest coefficients of a first fit with
    ``select_alpha``, refitted with ``alpha``; otherwise every word is fitted
    with ``alpha``.

    A scorer that can score a Python batch (``p_positive_batch``) explains
    each text inside the task that holds it: the variants are made, scored
    and fitted there, and only coefficients leave the task. Otherwise the
    variants become rows scored by the scorer's Spark expression; then only
    (id, sample, probability) is shuffled, exactly ``num_samples`` values
    per text, and the row-wise fit redraws the masks from their keys.
    Output: id, class, feature (word), weight, intercept, r2.
    """
    if hasattr(scorer, "p_positive_batch"):
        return _text_surrogates_in_task(df, scorer, id_col, text_col, num_samples, num_features, max_chars,
                                        seed, classes, select_alpha, alpha, kernel_width)
    nb = text_neighbourhood(df, id_col, text_col, num_samples, max_chars, seed, kernel_width)
    s = scorer.score(F.col("text"))
    scored = nb.select("id", "sample", "words", s["p_positive"].alias("p"),
                       F.when(F.col("sample") == 0, F.when(s["label"] == "POSITIVE", 1).otherwise(0))
                       .alias("_cls"))
    per_text = scored.groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("sample", "p"))).alias("_ps"),
        F.first("words", ignorenulls=True).alias("words"),
        F.max("_cls").alias("_cls"))
    cls = F.array(F.col("_cls")) if classes == "predicted" else F.array(F.lit(0), F.lit(1))

    @F.pandas_udf(FIT_TYPE)
    def fit(ids: pd.Series, words: pd.Series, probs: pd.Series, cl: pd.Series) -> pd.Series:
        out = [None] * len(ids)
        for rows, masks, kept in _drawn_texts(ids.tolist(), [len(w) for w in words], num_samples, seed):
            fits = _fit_texts(masks, kept, np.array([probs.iloc[i] for i in rows], dtype=np.float64),
                              kernel_width, num_features, select_alpha, alpha)
            for i, cols, beta, intercept, r2 in zip(rows, *fits):
                out[i] = [{"class": int(c), "feature": words.iloc[i][j], "weight": float(b), "intercept": float(a), "r2": float(r2)}
                          for c in cl.iloc[i] for b_c, a in [_of_class(c, beta, intercept)] for j, b in zip(cols, b_c)]
        return pd.Series(out)

    fitted = per_text.select("id", fit(F.col("id"), F.col("words"), F.transform("_ps", lambda x: x["p"]),
                                       cls).alias("_f"))
    return fitted.select("id", F.inline("_f"))


def _text_surrogates_in_task(df, scorer, id_col, text_col, num_samples, num_features, max_chars, seed,
                             classes, select_alpha, alpha, kernel_width) -> DataFrame:
    import pyarrow as pa

    ship_package(df.sparkSession)
    adds_up = hasattr(scorer, "adds_up_words") and scorer.adds_up_words(max_chars)
    t = truncate(F.col(text_col), max_chars)
    base = df.select(F.col(id_col).alias("id"), t.alias("_t")).select(
        "id",
        F.array_distinct(F.regexp_extract_all("_t", F.lit(f"({WORD})"), 1)).alias("words"),
        F.col("_t") if adds_up else F.regexp_extract_all("_t", F.lit(PIECE), 1).alias("_t"))
    base = base.where(F.size("words") > 0)
    id_type = df.schema[id_col].dataType.simpleString()

    def probabilities(words, texts, masks):
        if not adds_up:
            return np.array([scorer.p_positive_batch(["".join(compress(pieces, keep)) for keep in _kept_pieces(own, pieces, m).tolist()])
                             for own, pieces, m in zip(words, texts, masks)], dtype=np.float64)
        z = np.zeros(masks.shape[:2])
        for own, text, m, total in zip(words, texts, masks, z):
            for word, value in scorer.word_values(text).items():
                total += value * m[:, own.index(word)]
        return scorer.p_positive_of(z)

    def run(batches):
        for batch in batches:
            ids, (words, starts, flat) = batch.column("id").to_pylist(), _string_lists(batch.column("words"))
            texts = batch.column("_t").to_pylist() if adds_up else _string_lists(batch.column("_t"))[0]
            for rows, masks, kept in _drawn_texts(ids, [len(w) for w in words], num_samples, seed):
                p = probabilities([words[i] for i in rows], [texts[i] for i in rows], masks)
                cols, beta, intercept, r2 = _fit_texts(masks, kept, p, kernel_width, num_features, select_alpha, alpha)
                for c in [(p[:, :1] > 0.5).astype(np.int32)] if classes == "predicted" else [np.int32([[0]]), np.int32([[1]])]:
                    weights, constants = _of_class(c, beta, intercept[:, None])
                    row, of_class, constants, fit = (np.broadcast_to(x, cols.shape).ravel() for x in (rows[:, None], c, constants, r2[:, None]))
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id").take(pa.array(row)), pa.array(of_class), flat.take(pa.array((cols + starts[rows][:, None]).ravel())),
                        pa.array(weights.ravel()), pa.array(constants), pa.array(fit)],
                        names=["id", "class", "feature", "weight", "intercept", "r2"])

    return spread_once(base, "id").mapInArrow(lambda batches: _merged(run(batches)), SURROGATE_SCHEMA.format(id_type=id_type))


def lime_text(df: DataFrame, scorer, id_col: str, text_col: str, num_samples: int = 100,
              num_features: int = 10, max_chars: int = 512, seed: int = 33) -> DataFrame:
    """Word weights explaining each text's predicted class.

    The class is the scorer's label of the (truncated) original: 1 for
    POSITIVE, 0 for NEGATIVE. Output: id, class, feature (word), weight,
    intercept, r2 (at most ``num_features`` words per text).
    """
    return text_surrogates(df, scorer, id_col, text_col, num_samples, num_features, max_chars, seed,
                           "predicted", 0.01, 1.0)


# ---------------------------------------------------------------- images

def segment_masks(image_id, d: int, num_samples: int, seed: int) -> np.ndarray:
    """Keep-masks (samples x segments) of one image's neighbourhood.

    Sample 0 keeps every segment. In sample s >= 1 segment j is kept when
    ``mix64(b_s + j G) / 2^64 < 0.5``, ``b_s`` being element s of the keyed
    stream (seed, "lime_segment", id).
    """
    bases = py_keyed_stream(num_samples, seed, "lime_segment", image_id)
    with np.errstate(over="ignore"):
        draws = mix64(bases[:, None] + np.arange(d, dtype=np.uint64)[None, :] * np.uint64(GOLDEN))
    masks = draws < np.uint64(1 << 63)
    masks[0] = True
    return masks


def image_neighbourhood(df: DataFrame, id_col: str, n_segments_col: str, num_samples: int = 500,
                        seed: int = 33, kernel_width: float = 0.25) -> DataFrame:
    """Segment-masking variants of each image, with proximity weights.

    Sample 0 keeps every segment; each other sample keeps each segment with
    probability 0.5 (``segment_masks``). With k of d segments kept the
    weight is ``sqrt(exp(-(1 - sqrt(k/d))^2 / kernel_width^2))``. The rows
    of one image, one per variant, leave the task together.
    Output: id, sample, mask, n_kept, weight.
    """
    import pyarrow as pa

    ship_package(df.sparkSession)
    id_type = df.schema[id_col].dataType.simpleString()
    arrow_id = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]

    def run(batches):
        for batch in batches:
            for image_id, d in zip(batch["id"].to_pylist(), batch["d"].to_pylist()):
                masks = segment_masks(image_id, d, num_samples, seed)
                edges = np.arange(num_samples + 1, dtype=np.int32) * np.int32(d)
                yield pa.RecordBatch.from_arrays([
                    pa.array([image_id] * num_samples, type=arrow_id), pa.array(np.arange(num_samples, dtype=np.int32)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(masks.ravel())),
                    pa.array(masks.sum(axis=1).astype(np.int32))], names=["id", "sample", "mask", "n_kept"])

    base = df.select(F.col(id_col).alias("id"), F.col(n_segments_col).cast("int").alias("d"))
    out = spread(base, "id").mapInArrow(run, f"id {id_type}, sample int, mask array<boolean>, n_kept int")
    dist = F.lit(1.0) - F.sqrt(F.col("n_kept") / F.size("mask"))
    return out.withColumn("weight", F.sqrt(F.exp(-(dist * dist) / F.lit(kernel_width * kernel_width))))


def _image_neighbourhood_scores(image_id, h: int, w: int, data: bytes, segments, classifier,
                                num_samples: int, seed: int, hide_color: int, kernel_width: float,
                                batch: int):
    """Masks, proximity weights and class probabilities of one image's variants.

    Variants are built and scored ``batch`` at a time, so at most ``batch``
    masked copies of the image exist at once.
    """
    img = np.frombuffer(data, dtype=np.uint8).reshape(h, w, 3).astype(np.float64) / 255.0
    seg = np.asarray(segments, dtype=np.int64)
    d = int(seg.max()) + 1
    masks = segment_masks(image_id, d, num_samples, seed)
    values, probs = np.repeat(seg, 3), []
    for start in range(0, num_samples, batch):
        shown = masks[start:start + batch].take(values, axis=1)
        imgs = np.full(shown.shape, hide_color / 255.0)
        np.copyto(imgs, img.ravel(), where=shown)
        logits = classifier.logits(imgs.reshape(-1, h, w, 3))
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs.append(e / e.sum(axis=1, keepdims=True))
    dist = 1.0 - np.sqrt(masks.sum(axis=1) / d)
    return masks, np.sqrt(np.exp(-(dist ** 2) / kernel_width ** 2)), np.concatenate(probs)


def lime_image(df: DataFrame, classifier, id_col: str, num_samples: int = 500, top_labels: int = 2,
               hide_color: int = 0, seed: int = 33, kernel_width: float = 0.25, alpha: float = 1.0,
               batch: int = 100) -> DataFrame:
    """Segment weights for the ``top_labels`` most probable classes of each image.

    The classifier is a batch callback, so an image's whole explanation -
    drawing the masks, building and scoring the variants, and the weighted
    ridge fits (every segment, ``alpha``) - runs in the task that holds the
    image. Nothing but the coefficients leaves it: no variant rows and no
    shuffle. Output: id, class, feature (segment id), weight, intercept, r2.
    """
    ship_package(df.sparkSession)
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches):
        for pdf in batches:
            rows = []
            for image_id, h, w, data, segments in zip(pdf[id_col], pdf["height"], pdf["width"], pdf["data"],
                                                      pdf["segments"]):
                masks, wts, P = _image_neighbourhood_scores(image_id, int(h), int(w), data, segments, classifier,
                                                            num_samples, seed, hide_color, kernel_width, batch)
                Z = masks.astype(np.float64)
                for c in sorted({int(c) for c in np.argsort(-P[0], kind="stable")[:top_labels]}):
                    beta, intercept, r2 = weighted_ridge(Z, P[:, c], wts, alpha)
                    rows += [(image_id, c, str(j), float(b), float(intercept), float(r2))
                             for j, b in enumerate(beta)]
            yield pd.DataFrame(rows, columns=["id", "class", "feature", "weight", "intercept", "r2"])

    return spread(df.select(id_col, "height", "width", "data", "segments"), id_col).mapInPandas(
        run, SURROGATE_SCHEMA.format(id_type=id_type))


def explanation_mask(weights: DataFrame, images: DataFrame, id_col: str, class_col: str = "prediction",
                     num_features: int = 10) -> DataFrame:
    """Per-pixel +1 / -1 for the ``num_features`` segments of largest |weight|
    for each image's class (by sign), 0 elsewhere.

    ``weights``: id, class, feature, weight. ``images``: id_col, class_col,
    segments. Each image's top segments form a map of at most
    ``num_features`` entries, joined to the image on its id.
    """
    from glassbox.operators.selection import top_k_per_group
    chosen = weights.join(images.select(F.col(id_col).alias("id"), F.col(class_col).alias("class")),
                          ["id", "class"])
    top = top_k_per_group(chosen, ["id"], [F.desc(F.abs("weight")), F.asc(F.col("feature").cast("int"))],
                          num_features)
    signs = top.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("feature").cast("int"), F.when(F.col("weight") > 0, 1).otherwise(-1)))).alias("_m"))
    joined = images.join(signs, images[id_col] == signs["id"], "left").drop(signs["id"])
    m = F.coalesce(F.col("_m"), F.create_map().cast("map<int,int>"))
    mask = F.zip_with(F.col("segments"), broadcast_scalar(F.col("segments"), m),
                      lambda s, mm: F.coalesce(F.try_element_at(mm, s), F.lit(0)))
    return joined.withColumn("mask", mask).drop("_m")


def lime_image_masks(df: DataFrame, classifier, id_col: str, num_samples: int = 500, num_features: int = 10,
                     hide_color: int = 0, seed: int = 33, kernel_width: float = 0.25, alpha: float = 1.0,
                     batch: int = 100) -> DataFrame:
    """``explanation_mask`` of each image's predicted class, computed where the image is.

    The same result as ``lime_image`` followed by ``explanation_mask``: the
    predicted class is the most probable class of the unmasked image, its
    segments are fitted with ridge ``alpha``, and the ``num_features``
    segments of largest |weight| (ties by segment id) mark their pixels +1
    or -1 by sign. Done in one task per image: one decode, no join.
    Input rows: id_col, height, width, data, segments. Output: id,
    prediction, mask (per pixel, row-major).
    """
    ship_package(df.sparkSession)
    id_type = df.schema[id_col].dataType.simpleString()

    def run(batches):
        for pdf in batches:
            out = []
            for image_id, h, w, data, segments in zip(pdf[id_col], pdf["height"], pdf["width"], pdf["data"],
                                                      pdf["segments"]):
                masks, wts, P = _image_neighbourhood_scores(image_id, int(h), int(w), data, segments, classifier,
                                                            num_samples, seed, hide_color, kernel_width, batch)
                pred = int(np.argsort(-P[0], kind="stable")[0])
                beta, _, _ = weighted_ridge(masks.astype(np.float64), P[:, pred], wts, alpha)
                top = sorted(range(len(beta)), key=lambda j: (-abs(beta[j]), j))[:num_features]
                sign = np.zeros(len(beta), dtype=np.int32)
                sign[top] = np.where(beta[top] > 0, 1, -1)
                out.append((image_id, pred, sign[np.asarray(segments, dtype=np.int64)]))
            yield pd.DataFrame(out, columns=["id", "prediction", "mask"])

    return spread(df.select(id_col, "height", "width", "data", "segments"), id_col).mapInPandas(
        run, f"id {id_type}, prediction int, mask array<int>")
