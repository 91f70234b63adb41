"""Remove long passages that occur more than once in a corpus.

A repeat is a window of ``min_words`` consecutive words of one document whose
word sequence also starts anywhere else, in the same document or another.

Seeds: the smallest hash among the eight-word sequences of a window is its
anchor. Equal windows share their anchor, and neighbouring windows mostly have
the same one, so one row per anchor carries the fingerprints of all windows
around it. Extension: rows with the same anchor meet in one task, which compares
their windows and merges neighbouring repeated ones to maximal repeats.

Copies within one block of text are found before the shuffle. A block then
sends one copy, so a passage found in a third of all documents puts as many
rows in one task as there are blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glassbox.functions.hashing import mix64
from glassbox.llm.words import Words, packed_lists, sliding_minimum, text_blocks
from glassbox.session import ship_package

ANCHOR_WORDS = 8
FINGERPRINT_BYTES = 6
HELD_WINDOWS = 2_000_000
WINDOW_SCHEMA = "anchor long, id_key long, text_key long, start int, windows binary"
SPAN_SCHEMA = "id_key long, text_key long, start int, stop int"


def remove_repeats(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every row of
    ``docs`` gives one row, repeated rows too. Null and blank texts have no words and
    give an empty text. Repeats are judged on the input, not on what is left.
    """
    if min_words < ANCHOR_WORDS:
        raise ValueError(f"min_words must be {ANCHOR_WORDS} or more")
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key"))
    windows = docs.mapInArrow(lambda batches: _windows(batches, min_words), WINDOW_SCHEMA)
    spans = (windows.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(lambda batches: _repeats(batches, min_words), SPAN_SCHEMA)
             .groupBy("id_key", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    return (docs.join(spans, ["id_key", "text_key"], "left").select("doc_id", "text", "spans")
            .mapInArrow(_without_spans, "doc_id long, n_words long, n_removed long, text string"))


def _stretches(at: np.ndarray, *labels: np.ndarray) -> np.ndarray:
    """Where a stretch of consecutive numbers with the same labels begins."""
    if not len(at):
        return np.empty(0, np.int64)
    new = np.diff(at) != 1
    for label in labels:
        new |= label[1:] != label[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _repeated(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of them have occurred before."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    again = np.zeros(len(values), bool)
    again[order[1:][same]] = True
    repeated = again.copy()
    repeated[order[:-1][same]] = True
    return repeated, again


def _windows(batches, min_words: int) -> Iterator[pa.RecordBatch]:
    """Rows of windows by anchor, and rows for spans that are known to be repeated within their block."""
    for block in text_blocks(batches):
        words = Words(block.column("text"))
        hashes, inside = words.sequences(min_words)
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        anchors = sliding_minimum(words.sequences(ANCHOR_WORDS)[0], min_words - ANCHOR_WORDS + 1)[at].view(np.int64)
        hashes, document = hashes[at], words.document[at]
        repeated, again = _repeated(hashes)
        keys = [block.column(k).to_numpy() for k in ("id_key", "text_key")]

        sent = np.flatnonzero(~again)
        first = _stretches(at[sent], anchors[sent], document[sent])
        row = sent[first]
        prints = hashes[sent].view(np.uint8).reshape(-1, 8)[:, :FINGERPRINT_BYTES]
        yield _record(WINDOW_NAMES, anchors[row], *(k[document[row]] for k in keys), (at[row] - words.first[document[row]]).astype(np.int32), packed_lists(prints, first))

        known = np.flatnonzero(repeated)
        if len(known):
            first = _stretches(at[known], document[known])
            row, length = known[first], np.diff(np.append(first, len(known)))
            # Nothing is left to compare, so any task can pass these on: a hash of the document deals them out,
            # a negative start marks them, and the number of windows takes the fingerprints' place.
            keyed = [k[document[row]] for k in keys]
            spans = np.stack([length], axis=1).astype(np.int32)
            yield _record(WINDOW_NAMES, mix64((keyed[0] ^ keyed[1]).view(np.uint64)).view(np.int64), *keyed, (-1 - at[row] + words.first[document[row]]).astype(np.int32), packed_lists(spans, np.arange(len(row))))


WINDOW_NAMES = ["anchor", "id_key", "text_key", "start", "windows"]
SPAN_NAMES = ["id_key", "text_key", "start", "stop"]


def _record(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _repeats(batches, min_words: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated windows, from rows sorted by anchor.

    Windows are compared once all rows of their anchor have come. Of an anchor with
    more than ``HELD_WINDOWS`` windows, one of each different window is kept on.
    """
    held = np.empty(0, WINDOW)
    for batch in batches:
        columns = {name: batch.column(name) for name in WINDOW_NAMES}
        start = columns["start"].to_numpy()
        known = np.flatnonzero(start < 0)
        if len(known):
            length = np.frombuffer(b"".join(columns["windows"].take(pa.array(known)).to_pylist()), np.int32)
            begin = -1 - start[known]
            yield _record(SPAN_NAMES, columns["id_key"].to_numpy()[known], columns["text_key"].to_numpy()[known], begin, begin + length + np.int32(min_words - 1))
        held = np.concatenate([held, _spread(columns, np.flatnonzero(start >= 0))])
        if not len(held):
            continue
        done = int(np.searchsorted(held["anchor"], held["anchor"][-1]))
        if done:
            yield from _compared(held[:done], min_words)[0]
            held = held[done:]
        if len(held) > HELD_WINDOWS:
            found, held = _compared(held, min_words)
            yield from found
    yield from _compared(held, min_words)[0]


WINDOW = np.dtype([("anchor", np.int64), ("id_key", np.int64), ("text_key", np.int64), ("start", np.int32), ("told", bool), ("value", np.uint64)])


def _spread(columns: dict[str, pa.Array], rows: np.ndarray) -> np.ndarray:
    """One record for each window of the rows."""
    packed = columns["windows"].take(pa.array(rows)).to_pylist()
    count = np.array([len(p) // FINGERPRINT_BYTES for p in packed], np.int64)
    row = np.repeat(rows, count)
    out = np.zeros(len(row), WINDOW)
    for name in ("anchor", "id_key", "text_key", "start"):
        out[name] = columns[name].to_numpy()[row]
    out["start"] += (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)).astype(np.int32)
    value = np.zeros((len(row), 8), np.uint8)
    value[:, :FINGERPRINT_BYTES] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, FINGERPRINT_BYTES)
    out["value"] = value.view(np.uint64)[:, 0] ^ mix64(out["anchor"].view(np.uint64))
    return out


def _compared(windows: np.ndarray, min_words: int) -> tuple[list[pa.RecordBatch], np.ndarray]:
    """Spans of the windows that occur more than once and weren't told yet, and one of each different window."""
    if not len(windows):
        return [], windows
    repeated, again = _repeated(windows["value"])
    told = windows[repeated & ~windows["told"]]
    windows["told"] |= repeated
    if not len(told):
        return [], windows[~again]
    told = told[np.lexsort((told["start"], told["text_key"], told["id_key"]))]
    first = _stretches(told["start"].astype(np.int64), told["id_key"], told["text_key"])
    length = np.diff(np.append(first, len(told)))
    row = told[first]
    return [_record(SPAN_NAMES, row["id_key"], row["text_key"], row["start"], (row["start"] + length + min_words - 1).astype(np.int32))], windows[~again]


def _without_spans(batches) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        counts, removed, texts = [], [], []
        for text, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()  # bytes are split at ASCII white space only
            counts.append(len(words))
            if spans:
                kept, at = [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    kept += words[at:span["start"]]
                    at = max(at, span["stop"])
                words = kept + words[at:]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words).decode())
        yield _record(["doc_id", "n_words", "n_removed", "text"], block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string()))
