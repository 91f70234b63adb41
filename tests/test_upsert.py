"""The current-score table: newest call wins, and merging a batch again changes nothing."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from glassbox.operators.upsert import ScoreTable

LOG = "score_id bigint, review_id bigint, model_name string, variant string, label string, score double, scored_at timestamp"
T0 = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)
FIRST = [(1, 10, "m", "original", "POSITIVE", 0.9, T0), (2, 10, "m", "original", " negative", 0.7, T0 + HOUR),
         (2, 10, "m", "original", " negative", 0.7, T0 + HOUR), (3, 11, "m", "typos", None, 0.8, T0)]
SECOND = [(2, 10, "m", "original", " negative", 0.7, T0 + HOUR), (4, 10, "m", "original", "POSITIVE", 0.6, T0 - 24 * HOUR),
          (5, 11, "m", "typos", "positive", 0.55, T0)]


def test_any_order_and_repeats_give_the_same_table(spark, scratch):
    for k, batches in enumerate([*itertools.permutations([FIRST, SECOND]), [SECOND, FIRST, SECOND]]):
        table = ScoreTable(spark, os.path.join(scratch, str(k)))
        assert table.current().count() == 0
        for batch in batches:
            table.merge(spark.createDataFrame(batch, LOG))
        got = {(r["review_id"], r["variant"]): (r["score_id"], r["label"], r["n_calls"]) for r in table.current().collect()}
        # Call 2 is newest for review 10 whatever the order of arrival; call 4 only adds to the count.
        assert got == {(10, "original"): (2, "NEGATIVE", 3), (11, "typos"): (5, "POSITIVE", 1)}
