"""The whole corpus pipeline on a small made-up folder, with columns of clashing names, nulls and repeats."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from glassbox.llm import tokens

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, _id int, _text int, _spans int, row int"


def test_each_stage_takes_effect(spark, scratch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(11)

    def text(n):
        return " ".join(f"w{draw.randrange(500)}" for _ in range(n))

    copied, leaked = text(60), text(30)
    texts = {k: text(50) for k in range(40)} | {100: copied, 101: copied, 102: copied + " more", 200: f"{text(20)} {leaked} {text(20)}", 300: text(40) + " write to a.b@c.org", 400: None}
    texts |= {500 + k: " ".join(w + "$$" for w in text(50).split()) for k in range(40)}
    rows = [(k, t, "en", "a", 0, 1, 2, 3, 4) for k, t in texts.items()]
    spark.createDataFrame([*rows, rows[0]], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, 1, 0) for k in range(30)] + [(500 + k, 0, 0) for k in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == [*(c.split()[0] for c in COLUMNS.split(", ")), "ids"]
    kept = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(kept)
    assert set(kept) - {400} == {*range(40), 100, 300}
    assert kept[300].text.endswith("write to <email>") and kept[100].text == copied
    assert all((r._id, r._text, r._spans, r.row) == (1, 2, 3, 4) for r in kept.values())
    bpe = tokens.ByteBpe(spark, os.path.join(folder, tokens.RANKS_FILE))
    assert all(r.decoded == (r.text or "") for r in bpe.decode(found).collect())
